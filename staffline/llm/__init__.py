"""Text corpus operators: extraction, language, duplicates, scoring, mixing and packing.

Every operator takes DataFrames with the id and text columns named by arguments and returns a
DataFrame keyed by that id. Each module's ``run_*`` function applies its operator to one
``<data_dir>/<table>.parquet``.
"""
