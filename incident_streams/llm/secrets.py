"""Secrets in text: known forms, and strings too random to be words.

Three patterns find assignments to secret-sounding names, cloud access keys and
long hexadecimal runs.  Further candidates are long unbroken strings with a
digit: a window slides over each, its Shannon entropy is kept up to date from
the counts of the character that enters and the one that leaves, and windows
above the threshold of the candidate's character class mark a secret.  Parts
that an allow list knows as harmless are blanked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import read_table

# kind, pattern, the group whose length counts, its least length
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]{24,}+)", 1, 24),
)
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,}+)"
WINDOW = 20
# Character classes from narrow to wide, each with the entropy in bits a character that marks a secret.
CLASSES = (
    ("digits", r"^[0-9/_=+-]+$", None),
    ("hex", r"^(?:[0-9a-f_-]+|[0-9A-F_-]+)$", 3.0),
    ("alphanumeric", r"^(?:[0-9a-z_-]+|[0-9A-Z_-]+)$", 3.7),
    ("base64", r"^.+$", 3.8),
)
# Random-looking but harmless as a whole: UUIDs.
ALLOWED = r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
# Harmless parts of a string, whose rest is still judged: leading folders of file and page paths, and segments
# with placeholders or counted-up alphabets.
FOLDERS = r"^/?(?:[a-z0-9_-]{1,16}/){2,}"
HARMLESS = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|abcdefgh|0123456789|1234567890"
SEGMENT_END = "(?<=[/=])"
# Stands for each character of a harmless part; candidates have none.
BLANK = " "


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Each match of a pattern: start, end (code points, end exclusive) and one group's text."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), part.alias("part"))
    none = F.array().cast("array<struct<start:int,end:int,part:string>>")

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["part"].alias("part"))
        return F.when(piece["match"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found")))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), place, lambda done: done["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _base_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    return F.transform(F.filter(_matches(text, pattern, group), lambda m: F.length(m["part"]) >= least),
                       lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))


def _random_part(value: Column, threshold: Column) -> Column:
    """First and last window (by their last character's place) whose entropy reaches the threshold."""
    def share(n: Column) -> Column:  # what the n-th equal character adds to the sum of n log2 n
        n = n.cast("double")
        return F.when(n <= 1, F.lit(0.0)).otherwise(n * F.log2(n) - (n - 1) * F.log2(n - 1))

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def slide(seen: Column, char: Column) -> Column:
        full = F.length(seen["window"]) == WINDOW
        leaves = F.substring(seen["window"], 1, 1)
        less = F.when(full, share(count(seen["window"], leaves))).otherwise(F.lit(0.0))
        rest = F.when(full, F.substring(seen["window"], 2, WINDOW)).otherwise(seen["window"])
        total = seen["total"] - less + share(count(rest, char) + 1)
        window = F.concat(rest, char)
        high = (F.length(window) == WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= threshold)
        at = seen["at"] + 1
        return F.struct(window.alias("window"), total.alias("total"), at.alias("at"),
                        F.when(high, F.coalesce(seen["first"], at)).otherwise(seen["first"]).alias("first"),
                        F.when(high, at).otherwise(seen["last"]).alias("last"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0).alias("at"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.split(value, ""), start, slide, lambda seen: F.struct(seen["first"], seen["last"]))


def _without_harmless(value: Column) -> Column:
    """A candidate with its harmless parts blanked, as long as before."""
    folders = F.length(F.regexp_extract(value, FOLDERS, 0))
    value = F.concat(F.repeat(F.lit(BLANK), folders), F.substr(value, folders + 1))
    segments = F.transform(F.split(value, SEGMENT_END), lambda part: F.when(
        F.regexp_like(part, F.lit(HARMLESS)), F.repeat(F.lit(BLANK), F.length(part))).otherwise(part))
    return F.when(F.regexp_like(value, F.lit(HARMLESS)), F.array_join(segments, "")).otherwise(value)


def _entropy_spans(text: Column) -> Column:
    def threshold(value: Column) -> Column:
        rest = F.replace(value, F.lit(BLANK), F.lit(""))
        chosen = F.when(F.regexp_like(value, F.lit(ALLOWED)) | ~F.regexp_like(rest, F.lit("[0-9]")), F.lit(None).cast("double"))
        for _, members, bits in CLASSES:
            chosen = chosen.when(F.regexp_like(rest, F.lit(members)), F.lit(bits).cast("double"))
        return chosen

    judged = F.transform(_matches(text, CANDIDATE, 0),
                         lambda m: F.struct(m["start"].alias("start"), _without_harmless(m["part"]).alias("part")))
    rated = F.filter(F.transform(judged, lambda m: F.struct(m["start"].alias("start"), m["part"].alias("part"),
                                                            threshold(m["part"]).alias("bits"))),
                     lambda m: m["bits"].isNotNull())
    parts = F.transform(rated, lambda m: F.struct(m["start"].alias("start"), _random_part(m["part"], m["bits"]).alias("high")))
    return F.transform(F.filter(parts, lambda p: p["high"]["first"].isNotNull()),
                       lambda p: F.struct((p["start"] + p["high"]["first"] - WINDOW).alias("start"),
                                          (p["start"] + p["high"]["last"]).alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document the spans of secrets: doc_id and one array of (start, end) for each kind.

    Kinds are assign, access, hex and entropy.  Positions are code points, end
    exclusive.  Null text counts as empty; repeated rows are judged one by one.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = {kind: _base_spans(text, *form) for kind, *form in BASE_KINDS}
    kinds["entropy"] = _entropy_spans(text)
    return docs.select("doc_id", *[spans.alias(kind) for kind, spans in kinds.items()])


def joined_spans(kinds: tuple[str, ...]) -> Column:
    """Spans of several kinds as text, kind:start:end, by start and then in the order of the kinds."""
    def labelled(no: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(no).alias("no"),
                                                    s["end"].alias("end"), F.lit(kind).alias("kind")))

    texts = F.transform(F.array_sort(F.concat(*[labelled(i, kind) for i, kind in enumerate(kinds)])),
                        lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.concat_ws(",", texts)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with counts and a digest of the known forms."""
    base = tuple(kind for kind, *_ in BASE_KINDS)
    return (find_secrets(read_table(spark, tables_dir, "documents"))
            .select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
                    F.sha2(joined_spans(base), 256).alias("base_sha256"),
                    joined_spans((*base, "entropy")).alias("spans")))
