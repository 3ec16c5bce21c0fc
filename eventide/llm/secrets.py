"""Finding credentials in text and code, and masking them.

Three patterns find secrets by their look. Besides, every text is lexed for assignments in
source and configuration syntax (``name = "literal"``, ``name: literal``, ``"name" => x``).
Constants are followed from name to name, and a literal is judged by the names that it ends up
in: one that reaches ``db_password`` is a secret even if it was first bound to ``x``.

Offsets are code points, ends exclusive. A null text counts as an empty one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("assign", "access", "hex", "literal")
MASK = "[MASKED]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

NAME = r"[A-Za-z_][\w.-]*+"
#: Brackets nested up to four deep; a single colon ends them, so that a line is read only once.
GROUP = r"[\[<(](?:[^\n:\[\]<>()]|::)*+[\]>)]"
for _ in range(3):
    GROUP = rf"[\[<(](?:[^\n:\[\]<>()]|::|{GROUP})*+[\]>)]"
TYPE = rf"(?:&(?:'\w++[ \t]++)?+(?:mut[ \t]++)?+)?+(?:{NAME}(?:::{NAME})*+(?:{GROUP})*+|(?:{GROUP})++)[?!*]?+"
#: An equals sign behind a type or a name. One without space before it may belong to an unquoted value.
EQUALS = r"""(?:[ \t]++=(?![=>])|=(?=[ \t]*+[bru]{0,2}["']))"""
TARGET = rf"{NAME}(?:\[[^\]\n=:]*+\])*+"
#: Quoted three times, over any lines, or once; a backslash takes the next character's meaning.
LITERAL = (r'''(?:"""(?P<block>(?:[^"\\]|\\.|"(?!""))*+)"""|''' r"""'''(?P<lines>(?:[^'\\]|\\.|'(?!''))*+)'''|"""
           r'''"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')''')
#: A name with an optional type, an operator, further names in a chain of assignments, and what is
#: assigned: a quoted literal, or a bare word that may be a name. Go has the type behind the name.
BINDING = re.compile(rf"""(?<![\w.$-])(?:(?:var|const)[ \t]++(?P<first>{NAME})[ \t]++)?(?P<name>{NAME})["'\]]{{0,2}}[?!]?+[ \t]*+"""
                     rf"""(?::[ \t]*+(?P<type>{TYPE})(?:[ \t]*+[|&][ \t]*+{TYPE})*+{EQUALS}|:=|=>|=(?!=)|:(?!//))[ \t]*+"""
                     rf"""(?P<chain>(?:{TARGET}[ \t]++=(?![=>])[ \t]*+)*(?:(?:{TARGET}=)++(?=[ \t]*+[bru]{{0,2}}["']))?)[ \t]*+"""
                     r"""(?:[bru]{1,2}(?=["']))?+(?:%s|(?P<bare>[^\s"',;(){}\[\]]++))""" % LITERAL, re.A)
#: One more literal that continues the one before, next to it or behind an operator, on this line or the next.
MORE = re.compile(r"""[ \t]*+(?:\+|\.\.?|&)?+[ \t]*+(?:\\?\n[ \t]*+)?+(?:\+[ \t]*+)?+[bru]{0,2}%s""" % LITERAL)
NAMES = re.compile(NAME, re.A)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: Weights of the words that a sensitive name is made of; a literal needs 2 in all.
SENSITIVE = {"password": 2, "passwd": 2, "passphrase": 2, "pwd": 2, "secret": 2, "token": 2, "credential": 2,
             "credentials": 2, "apikey": 2, "bearer": 2, "private": 1, "access": 1, "auth": 1, "api": 1,
             "signing": 1, "encryption": 1, "key": 1, "pass": 2}
HARMLESS = re.compile(r"(?i)(?:your|example|sample|change|dummy|placeholder|none|null|true|false|xxx|\*\*\*|\$\{|<|%\()")


def sensitivity(name: str) -> int:
    """How strongly a name says that it holds a secret."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in NAME_PARTS.findall(name))


def holds_phrases(name: str) -> bool:
    """Whether one word of the name alone says that it holds a secret, which may then have spaces."""
    return any(SENSITIVE.get(part.lower(), 0) >= 2 for part in NAME_PARTS.findall(name))


def is_secret(name: str, value: str) -> bool:
    return (len(value) >= 8 and sensitivity(name) >= 2 and (" " not in value or holds_phrases(name))
            and not HARMLESS.match(value))


def literal_parts(text: str, first: re.Match) -> list[tuple[int, int]]:
    """The spans of a literal and of all that are joined to it."""
    spans, at = [first.span(first.lastgroup)], first.end()
    while more := MORE.match(text, at):
        spans.append(more.span(more.lastgroup))
        at = more.end()
    return spans


def bound_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names."""
    values: dict[str, list[tuple[int, int]]] = {}
    found = set()
    for m in BINDING.finditer(text):
        if known := m.lastgroup != "bare":
            spans = literal_parts(text, m)
        elif known := m["bare"] in values:
            spans = values[m["bare"]]
        else:
            spans = [m.span("bare")]
        value = "".join(text[slice(*span)] for span in spans)
        for name in (m["first"], m["name"], *NAMES.findall(m["chain"])):
            if name:
                values[name] = spans
                if is_secret(name, value) and (known or any(c.isdigit() for c in value)):
                    found.update(span for span in spans if span[0] < span[1])
        # What stands where a type may stand can also be an unquoted value.
        if m["type"] and is_secret(m["name"], m["type"]) and any(c.isdigit() for c in m["type"]):
            found.add(m.span("type"))
    return sorted(found)


def secrets(text: str) -> list[tuple[int, str, int, int]]:
    """``(start, kind, end, where the secret value itself starts)`` in order of start and kind."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(start, 3, end, start) for start, end in bound_literals(text)]
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def masked(text: str) -> str:
    """The text with every secret value replaced by :data:`MASK`; names and prose stay."""
    parts, at = [], 0
    for value, end in sorted((value, end) for _, _, end, value in secrets(text)):
        if value >= at:
            parts += [text[at:value], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def joined(found: list[tuple[int, str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end, _ in found)


def scan(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, a count per kind of pattern, a digest of their spans, and all ``spans``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for text in batch["text"]:
                found = secrets(text.as_py() or "")
                base = [f for f in found if f[1] != "literal"]
                kinds = [f[1] for f in base]
                row = [*map(kinds.count, KINDS[:3]), hashlib.sha256(joined(base).encode()).hexdigest(), joined(found)]
                for column, value in zip(columns, row):
                    column.append(value)
            kinds_of = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds_of)],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets masked in ``text``; all rows and other columns stay as they are."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if t.as_py() is None else masked(t.as_py()) for t in batch["text"]],
                             batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if k == at else c for k, c in enumerate(batch.columns)],
                                             batch.schema.names)

    return documents.mapInArrow(run, StructType(documents.schema.fields))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
