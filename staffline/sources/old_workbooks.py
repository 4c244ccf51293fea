"""Cells of ``.xls`` workbooks (BIFF8 records inside a compound file).

A compound file is a small file system: chains of sectors listed in an allocation table, with short
streams packed into a stream of their own. The workbook stream in it is a sequence of records; those of
the first sheet hold the cells, and texts sit in a table shared by all sheets.
"""

from __future__ import annotations

import re
import struct
from datetime import date, timedelta

MAGIC = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
_LAST = 0xFFFFFFFA  # sector numbers from here on mark ends and free sectors
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_FORMATS = (14, 15, 16, 17, 22)

# Record types read here.
_EOF, _CONTINUE, _DATE_BASE, _SHEET, _SHARED, _FORMAT, _STYLE, _START = 0x0A, 0x3C, 0x22, 0x85, 0xFC, 0x41E, 0xE0, 0x809
_SHARED_CELL, _TEXT_CELL, _RICH_CELL, _NUMBER, _SHORT, _SHORTS, _FORMULA, _FORMULA_TEXT, _BOOLEAN = (
    0xFD, 0x204, 0xD6, 0x203, 0x27E, 0xBD, 0x06, 0x207, 0x205)


def shortest(number: float) -> str:
    """A number's shortest decimal text, without an exponent or an empty fraction."""
    if number == int(number):
        return str(int(number))
    text = repr(number)
    return text if "e" not in text else f"{number:.20f}".rstrip("0")


def _chain(table: list[int], start: int) -> list[int]:
    found = []
    while start < _LAST:
        if len(found) > len(table):
            raise ValueError("sectors in a circle")
        found.append(start)
        start = table[start]
    return found


def workbook_stream(content: bytes) -> bytes:
    """The workbook stream of a compound file; a file that ends before it does is an error."""
    if not content.startswith(MAGIC):
        raise ValueError("no compound file")
    sector, short = (1 << n for n in struct.unpack_from("<HH", content, 30))
    directory, _, limit, short_table, _, more, _ = struct.unpack_from("<IIIIIII", content, 48)

    def read(numbers: list[int]) -> bytes:
        parts = [content[(n + 1) * sector:(n + 2) * sector] for n in numbers]
        if any(not p for p in parts):
            raise ValueError("file is cut off")
        return b"".join(parts)

    def numbers(data: bytes) -> list[int]:
        return list(struct.unpack(f"<{len(data) // 4}I", data[:len(data) // 4 * 4]))

    places = numbers(content[76:512])
    while more < _LAST:
        *further, more = numbers(read([more]))
        places += further
    table = numbers(read([p for p in places if p < _LAST]))
    entries = read(_chain(table, directory))
    root = None
    for at in range(0, len(entries) - 127, 128):
        length, kind = struct.unpack_from("<HB", entries, at + 64)
        name = entries[at:at + max(0, length - 2)].decode("utf-16-le")
        start, size = struct.unpack_from("<II", entries, at + 116)
        if kind == 5:
            root = start
        elif kind == 2 and name in ("Workbook", "Book"):
            if size >= limit:
                data = read(_chain(table, start))
            else:
                packed = read(_chain(table, root))
                chain = _chain(numbers(read(_chain(table, short_table))), start)
                data = b"".join(packed[n * short:(n + 1) * short] for n in chain)
            if len(data) < size:
                raise ValueError("file is cut off")
            return data[:size]
    raise ValueError("no workbook in the file")


def _records(stream: bytes, at: int):
    """Records from a place on, up to the end of that sheet, as (type, parts); runs of continued parts stay apart."""
    depth, kind, parts = 0, None, []
    while True:
        new, length = struct.unpack_from("<HH", stream, at)
        data = stream[at + 4:at + 4 + length]
        at += 4 + length
        if new == _CONTINUE:
            parts.append(data)
            continue
        if kind is not None:
            yield kind, parts
        kind, parts = new, [data]
        depth += (new == _START) - (new == _EOF)
        if depth <= 0:
            return


class _Texts:
    """Reads texts that may run on into further parts, where each part first repeats the character width."""

    def __init__(self, parts: list[bytes], at: int = 0):
        self.parts, self.part, self.at = parts, 0, at

    def take(self, n: int) -> bytes:
        out = b""
        while True:
            piece = self.parts[self.part][self.at:self.at + n - len(out)]
            out, self.at = out + piece, self.at + len(piece)
            if len(out) == n:
                return out
            self.part, self.at = self.part + 1, 0

    def text(self, length_bytes: int = 2) -> str:
        count = int.from_bytes(self.take(length_bytes), "little")
        flags = self.take(1)[0]
        runs = int.from_bytes(self.take(2), "little") if flags & 8 else 0
        extra = int.from_bytes(self.take(4), "little") if flags & 4 else 0
        out = []
        while count:
            if self.at == len(self.parts[self.part]):
                self.part, self.at = self.part + 1, 1
                flags = self.parts[self.part][0]
            width = 2 if flags & 1 else 1
            n = min(count, (len(self.parts[self.part]) - self.at) // width)
            if not n:
                raise ValueError("broken text")
            out.append(self.take(n * width).decode("utf-16-le" if width == 2 else "latin-1", "surrogatepass"))
            count -= n
        self.take(4 * runs + extra)
        return "".join(out)


def _short_number(packed: int) -> float:
    """A number in short form: 30 bits of an integer or of a double, on request a hundredth of it."""
    if packed & 2:
        value = float((packed >> 2) - ((packed >> 31) << 30))
    else:
        value = struct.unpack("<d", struct.pack("<Q", (packed & 0xFFFFFFFC) << 32))[0]
    return value / 100 if packed & 1 else value


def decode_xls(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text, with empty cells as None; numbers formatted as dates as ``yyyy-MM-dd``."""
    stream = workbook_stream(content)
    texts, formats, styles, sheet, base = [], {}, [], None, date(1899, 12, 30)
    for kind, parts in _records(stream, 0):
        data = parts[0]
        if kind == _SHARED:
            reader = _Texts(parts, 8)
            texts = [reader.text() for _ in range(struct.unpack_from("<I", data, 4)[0])]
        elif kind == _FORMAT:
            formats[struct.unpack_from("<H", data)[0]] = _FORMAT_TEXT.sub("", _Texts(parts, 2).text()).lower()
        elif kind == _STYLE:
            styles.append(struct.unpack_from("<H", data, 2)[0])
        elif kind == _DATE_BASE and data[0]:
            base = date(1904, 1, 1)
        elif kind == _SHEET and sheet is None and data[5] == 0:  # the first sheet of cells, not a chart
            sheet = struct.unpack_from("<I", data)[0]
    if sheet is None:
        raise ValueError("no sheet")
    dates = [f in _DATE_FORMATS or any(c in formats.get(f, "") for c in "dy") for f in styles]

    def number(value: float, style: int) -> str:
        if style < len(dates) and dates[style]:
            return (base + timedelta(days=int(value))).isoformat()
        return shortest(value)

    rows: dict[int, dict[int, str | None]] = {}
    pending = None
    for kind, parts in _records(stream, sheet):
        data = parts[0]
        if kind == _FORMULA_TEXT and pending:
            rows[pending[0]][pending[1]] = _Texts(parts).text()
            continue
        if kind not in (_SHARED_CELL, _TEXT_CELL, _RICH_CELL, _NUMBER, _SHORT, _SHORTS, _FORMULA, _BOOLEAN):
            continue
        row, column, style = struct.unpack_from("<HHH", data)
        cells = rows.setdefault(row, {})
        if kind == _SHARED_CELL:
            cells[column] = texts[struct.unpack_from("<I", data, 6)[0]]
        elif kind in (_TEXT_CELL, _RICH_CELL):
            cells[column] = _Texts(parts, 6).text()
        elif kind == _NUMBER:
            cells[column] = number(struct.unpack_from("<d", data, 6)[0], style)
        elif kind == _SHORT:
            cells[column] = number(_short_number(struct.unpack_from("<I", data, 6)[0]), style)
        elif kind == _SHORTS:
            for i, at in enumerate(range(4, len(data) - 2, 6)):
                style, packed = struct.unpack_from("<HI", data, at)
                cells[column + i] = number(_short_number(packed), style)
        elif kind == _BOOLEAN:
            cells[column] = None if data[7] else str(data[6])
        elif data[12:14] != b"\xff\xff":
            cells[column] = number(struct.unpack_from("<d", data, 6)[0], style)
        else:  # a formula's text follows in a record of its own
            cells[column] = str(data[8]) if data[6] == 1 else None
            pending = (row, column) if data[6] == 0 else None
    width = max((max(cells) + 1 for cells in rows.values() if cells), default=0)
    return [[rows[r].get(c) for c in range(width)] for r in sorted(rows)]
