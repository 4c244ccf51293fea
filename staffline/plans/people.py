"""People in the hiring portal: merging candidate lists taken over from other systems, and erasure.

``merge_candidate_imports`` links imports and applicants through shared contacts, transitively, and keeps
one profile per person. ``erase_deleted_applicants`` removes whoever deleted their account from every
portal table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import blank_as_null, normalise_email, normalise_phone
from staffline.operators.graph import connected_components
from staffline.sinks.tables import append_rows, overwrite_table, table_exists
from staffline.sources.tables import read_table
from staffline.workspace import run_database, spooled

#: Portal tables that hold rows of an applicant, with the name each has in the erasure log.
APPLICANT_TABLES = {"applications": "applications", "portal_events": "events", "screen_scores": "scores"}


# --------------------------------------------------------------------------- candidate lists

def merge_candidate_imports(imports: DataFrame, applicants: DataFrame) -> DataFrame:
    """One profile per person found in the imported lists, with the applicant id of who is in the portal.

    Records that share an e-mail address or phone number are one person, directly or through others.
    Deleted applicants are ignored. Every field comes from the person's latest import that fills it.
    """
    contacts = [normalise_email("email").alias("email"), normalise_phone("phone_number").alias("phone_number")]
    # Imports and applicants have ids of their own; even and odd nodes keep them apart.
    listed = imports.select((F.col("import_id") * 2).alias("node"), "import_id", "updated_at", blank_as_null("first_name").alias("first_name"),
                            blank_as_null("last_name").alias("last_name"), *contacts)
    portal = applicants.filter(F.col("deleted_at").isNull()).select((F.col("applicant_id") * 2 + 1).alias("node"), "applicant_id", *contacts)
    keys = F.array(F.concat(F.lit("e:"), F.col("email")), F.concat(F.lit("p:"), F.col("phone_number")))
    links = listed.select("node", F.explode(keys).alias("key")).unionByName(portal.select("node", F.explode(keys).alias("key")))
    people = connected_components(links, "node", "key")

    def latest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct("updated_at", "import_id"))).alias(column)

    profiles = listed.join(people, "node", "left").groupBy(F.coalesce("component", "node").alias("person")).agg(
        F.min("import_id").alias("import_id"), F.count(F.lit(1)).alias("imports"),
        *[latest(c) for c in ("first_name", "last_name", "email", "phone_number")])
    known = portal.select("node", "applicant_id").join(people, "node").groupBy(F.col("component").alias("person")).agg(
        F.min("applicant_id").alias("applicant_id"), F.count_distinct("applicant_id").alias("applicants"))
    return profiles.join(known, "person", "left").select(
        "import_id", "imports", "applicant_id", F.coalesce("applicants", F.lit(0)).cast("long").alias("applicants"),
        "first_name", "last_name", "email", "phone_number")


# --------------------------------------------------------------------------- erasure

def erase_deleted_applicants(spark: SparkSession, database: str, tables: Sequence[str] = tuple(APPLICANT_TABLES)) -> DataFrame:
    """Remove applicants with a ``deleted_at`` and all their rows from the portal tables of ``database``.

    What each table will lose is logged in ``erasure_log`` before anything goes, and ``applicants`` goes last,
    so a run that stops in between is finished by the next with the figures first logged. A rewritten table
    takes the old one's place only after it is complete and checked. Returns the log rows of this run.
    """
    log = f"{database}.erasure_log"
    leaving = spark.table(f"{database}.applicants").filter(F.col("deleted_at").isNotNull()).groupBy("applicant_id").agg(
        F.max("deleted_at").alias("deleted_at"))
    entries = leaving
    for table in tables:
        lost = spark.table(f"{database}.{table}").join(leaving.select("applicant_id"), "applicant_id", "left_semi").groupBy(
            "applicant_id").agg(F.count(F.lit(1)).alias(table))
        entries = entries.join(lost, "applicant_id", "left")
    counts = [F.coalesce(t, F.lit(0)).cast("long").alias(APPLICANT_TABLES.get(t, t)) for t in tables]
    entries = entries.select("applicant_id", "deleted_at", *counts)
    if table_exists(spark, log):
        entries = entries.join(spark.table(log).select("applicant_id"), "applicant_id", "left_anti")
    erased = spooled(leaving, "erasure")
    append_rows(spooled(entries, "erasure"), log)
    if not erased.isEmpty():
        for table in (*tables, "applicants"):
            _rewrite_without(spark, f"{database}.{table}", erased)
    return spark.table(log).join(erased.select("applicant_id"), "applicant_id", "left_semi")


def _rewrite_without(spark: SparkSession, table: str, erased: DataFrame) -> None:
    """Replace a table by its rows of people who stay; rows without an applicant stay too."""
    old = spark.table(table)
    kept = old.join(erased.select("applicant_id"), "applicant_id", "left_anti").select(*old.columns)
    overwrite_table(kept, f"{table}_next")
    if not spark.table(f"{table}_next").join(erased, "applicant_id", "left_semi").isEmpty():
        raise RuntimeError(f"{table} still holds rows of erased applicants")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {table}_next RENAME TO {table}")


# --------------------------------------------------------------------------- jobs over a table folder

def run_merge_candidate_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_candidate_imports(read_table(spark, data_dir, "candidate_imports"),
                                   read_table(spark, data_dir, "applicants", ["applicant_id", "email", "phone_number", "deleted_at"]))


def run_erase_deleted_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the portal tables into a fresh run database and erase there; the given tables stay as they are."""
    database = run_database(spark, "erasure")
    for table in ("applicants", *APPLICANT_TABLES):
        overwrite_table(read_table(spark, data_dir, table), f"{database}.{table}")
    return erase_deleted_applicants(spark, database)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ERASE_DELETED_APPLICANTS_SQL = """
SELECT a.applicant_id, a.deleted_at,
       (SELECT COUNT(*) FROM applications x WHERE x.applicant_id = a.applicant_id) AS applications,
       (SELECT COUNT(*) FROM portal_events x WHERE x.applicant_id = a.applicant_id) AS events,
       (SELECT COUNT(*) FROM screen_scores x WHERE x.applicant_id = a.applicant_id) AS scores
FROM applicants a WHERE a.deleted_at IS NOT NULL
"""

_SQL_TRIM = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _sql_filled(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^{_SQL_TRIM}+|{_SQL_TRIM}+$', '', 'g'), '')"


_SQL_PHONE = "regexp_replace(phone_number, '[^0-9]', '', 'g')"
_SQL_CONTACTS = f"""lower({_sql_filled('email')}) AS email,
    NULLIF(CASE WHEN length({_SQL_PHONE}) = 11 AND {_SQL_PHONE} LIKE '1%' THEN substr({_SQL_PHONE}, 2) ELSE {_SQL_PHONE} END, '') AS phone_number"""

MERGE_CANDIDATE_IMPORTS_SQL = f"""
WITH RECURSIVE
  i AS (SELECT import_id, updated_at, {_sql_filled('first_name')} AS first_name, {_sql_filled('last_name')} AS last_name, {_SQL_CONTACTS}
        FROM candidate_imports),
  a AS (SELECT applicant_id, {_SQL_CONTACTS} FROM applicants WHERE deleted_at IS NULL),
  n AS (SELECT 'i' || import_id AS node, email, phone_number FROM i UNION ALL SELECT 'a' || applicant_id, email, phone_number FROM a),
  k AS (SELECT node, 'e:' || email AS key FROM n WHERE email IS NOT NULL
        UNION SELECT node, 'p:' || phone_number FROM n WHERE phone_number IS NOT NULL),
  reached AS (SELECT import_id AS start, 'i' || import_id AS node FROM i
              UNION SELECT r.start, other.node FROM reached r JOIN k mine ON mine.node = r.node JOIN k other ON other.key = mine.key),
  people AS (SELECT node, MIN(start) AS person FROM reached GROUP BY node)
SELECT p.person AS import_id, COUNT(i.import_id) AS imports, MIN(a.applicant_id) AS applicant_id, COUNT(a.applicant_id) AS applicants,
       arg_max(i.first_name, (i.updated_at, i.import_id)) FILTER (WHERE i.first_name IS NOT NULL) AS first_name,
       arg_max(i.last_name, (i.updated_at, i.import_id)) FILTER (WHERE i.last_name IS NOT NULL) AS last_name,
       arg_max(i.email, (i.updated_at, i.import_id)) FILTER (WHERE i.email IS NOT NULL) AS email,
       arg_max(i.phone_number, (i.updated_at, i.import_id)) FILTER (WHERE i.phone_number IS NOT NULL) AS phone_number
FROM people p LEFT JOIN i ON p.node = 'i' || i.import_id LEFT JOIN a ON p.node = 'a' || a.applicant_id
GROUP BY p.person
"""
