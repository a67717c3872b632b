"""Credentials in texts, with weak candidates confirmed by their counterparts.

Some strings are credentials by their form: a value assigned to a name such as
``password``, a prefixed access id, a long hexadecimal string. Others are only suspicious:
a bare 40-character key, an account id, an address. These are reported when complementary
parts stand close together, as in a configuration block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

#: Kind, pattern with the prefix and the value as groups, fewest characters of the value.
STRONG = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"()(AKIA[A-Z0-9]+)", 18),
    ("hex", r"()([0-9a-f]{16,})", 16),
)
#: Parts that mean little by themselves.
WEAK = (
    ("identifier", r"""((?i:access_?id|client_?id|account_?id|user_?name)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9_.@-]+)""", 4),
    ("key", r"((?<![A-Za-z0-9+/]))([A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))", 40),
    ("endpoint", r"""()(https?://[A-Za-z0-9.-]+[^\s"'<>]*)""", 12),
)
KINDS = [kind for kind, _, _ in STRONG + WEAK]
#: What replaces a credential.
MASK = "[secret]"
#: Parts belong together when at most so many characters lie between them.
SCOPE = 200
#: Which kinds confirm a weak one.
PARTNERS = {
    "identifier": ("key", "assign", "hex"),
    "key": ("identifier", "access", "endpoint"),
    "endpoint": ("key",),
}
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Spans of a pattern's non-overlapping matches whose value is long enough.

    Matches are marked with control characters, which texts do not use for anything; any
    that do occur are first replaced one for one, so positions stay in code points.
    """
    plain = F.when(text.rlike("[\x01-\x03]"), F.translate(text, "\x01\x02\x03", "\x04\x04\x04")).otherwise(text)
    marked = F.regexp_replace(plain, F.lit(pattern), F.lit("\x01$1\x02$2\x03"))
    before = lambda part, mark: F.char_length(F.substring_index(part, mark, 1))
    none = F.array().cast(SPAN)

    def step(state: Column, part: Column) -> Column:
        prefix = before(part, "\x02")
        value = before(part, "\x03") - prefix - 1
        span = F.struct(
            state["at"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            (state["at"] + prefix + value).alias("end"),
        )
        found = F.when(value >= least, F.concat(state["found"], F.array(span).cast(SPAN))).otherwise(state["found"])
        return F.struct((state["at"] + F.char_length(part) - 2).alias("at"), found.alias("found"))

    parts = F.split(marked, "\x01")
    start = F.struct(before(marked, "\x01").alias("at"), none.alias("found"))
    spans = F.aggregate(F.slice(parts, 2, F.size(parts)), start, step, lambda s: s["found"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def linked_parts(parts: DataFrame) -> DataFrame:
    """Weak parts of ``parts (doc_id, text_hash, part)`` with a partner in their scope.

    An interval join: every part lies in the cells of SCOPE characters that it covers and is
    compared with the parts of those cells and their neighbours only. A cell holds few parts,
    because they take up its characters, so the pairs grow with the text and not with its
    square.
    """
    first, last = F.floor(F.col("part.start") / SCOPE), F.floor(F.col("part.end") / SCOPE)
    keys = ["doc_id", "text_hash"]
    weak = parts.where(F.col("part.kind").isin(list(PARTNERS)))
    near = weak.select(*keys, F.explode(F.sequence(first - 1, last + 1)).alias("cell"), "part")
    others = parts.select(
        F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"), F.explode(F.sequence(first, last)).alias("other_cell"), F.col("part").alias("other")
    )
    # Texts without an id have parts to link, too.
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash")) & (F.col("cell") == F.col("other_cell"))
    fits = F.lit(False)
    for kind, partners in PARTNERS.items():
        fits = fits | ((F.col("part.kind") == kind) & F.col("other.kind").isin(list(partners)))
    apart = F.col("part.start") != F.col("other.start")
    close = F.greatest("part.start", "other.start") - F.least("part.end", "other.end") <= SCOPE
    return near.join(others, same).where(fits & apart & close).select(*keys, "part").distinct()


def scan(docs: DataFrame) -> DataFrame:
    """All credentials in ``docs (doc_id, text)``, one row per row.

    Returns ``doc_id``, ``text_hash``, ``strong`` (spans found by form) and ``spans`` (those and the
    confirmed weak ones), both ordered by start, then kind; ends are exclusive. Null and
    empty texts have none. Repeated rows each get the same spans.
    """
    text = F.coalesce("text", F.lit(""))
    array = lambda rules: F.sort_array(F.concat(*[find(text, *rule) for rule in rules]))
    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), array(STRONG).alias("strong"), array(WEAK).alias("weak"))
    found = stored(found, "credentials")
    parts = found.where(F.size("weak") > 0).select(
        "doc_id", "text_hash", F.explode(F.concat("strong", "weak")).alias("part")
    )
    linked = linked_parts(parts.distinct()).select(
        F.col("doc_id").alias("linked_id"), F.col("text_hash").alias("linked_hash"), "part"
    )
    confirmed = linked.groupBy("linked_id", "linked_hash").agg(F.collect_list("part").alias("linked"))
    same = F.col("doc_id").eqNullSafe(F.col("linked_id")) & (F.col("text_hash") == F.col("linked_hash"))
    return found.join(confirmed, same, "left").select(
        "doc_id",
        "text_hash",
        "strong",
        F.sort_array(F.concat("strong", F.coalesce("linked", F.array().cast(SPAN)))).alias("spans"),
    )



def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by MASK.

    Overlapping spans become one mask. Rows, other columns and texts without credentials
    stay as they are.
    """
    spans = scan(docs).where(F.size("spans") > 0).select("text_hash", F.col("spans").alias("found")).dropDuplicates(["text_hash"])
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("found", start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return (
        rows.join(spans, "text_hash", "left")
        .select(F.when(F.col("found").isNull(), text).otherwise(masked).alias("masked"), "row")
        .select(*[F.col("masked").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    )
