"""Find secrets in texts with regular expressions behind a trigram index, in Spark's own functions only.

Most texts hold no secret, and most rules have a literal part.  From each rule's expression follows
which trigrams a text must contain for it to match.  An inverted index of those trigrams tells
which texts are candidates of which rules; only they are searched with the rule itself.
A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most strings that a part of an expression may stand for before it counts as open.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: White space between the lines of a key, also as the escapes that strings in JSON or code have.
_GAP = r"(?:\s|\\[nrt])"
#: A private key from its BEGIN to its END line.  Where END is missing, the lines of base64 are the key; the last may be
#: short.  Repeats are possessive, so that long texts need no stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}*+(?:Proc-Type:\s*+[\w,]++|DEK-Info:\s*+[\w,-]++))*+"
    rf"(?:{_GAP}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    rf"(?:{_GAP}++[A-Za-z0-9+/]{{1,15}}+(?:={{1,2}}+|(?=[ \t]*(?:[\r\n]|\\[nr]|\Z))))?+"
    r")?+"
)

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
)


def _strings(part) -> set[str] | None:
    """Every string, in lower case, that part of a parsed expression can match; None if there are many."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN":
        if all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
    elif kind == "SUBPATTERN":
        return _all_strings(value[-1])
    elif kind == "BRANCH":
        branches = [_all_strings(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    elif kind == "MAX_REPEAT" and value[1] == 1:
        inner = _all_strings(value[2])
        return inner if value[0] or inner is None else inner | {""}
    return None


def _all_strings(parts) -> set[str] | None:
    out = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, all of one of which are in any text that ``pattern`` matches.

    A list that holds the empty set demands nothing.
    """
    clauses = {frozenset()}

    def demand(strings: set[str]) -> None:
        nonlocal clauses
        grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in grams:
            clauses = {a | b for a, b in product(clauses, grams)}

    run = {""}
    for part in re._parser.parse(pattern):
        more = _strings(part)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
        else:
            demand(run)
            run = more or {""}
    demand(run)
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def _candidates(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Which rules can match which texts, by the index: ``key``, ``rules`` (their kinds)."""
    clauses = [
        (gram, rule.kind, number, len(clause))
        for rule in rules
        for number, clause in enumerate(trigram_query(rule.pattern))
        for gram in clause
    ]
    wanted = rows.sparkSession.createDataFrame(clauses, "gram string, kind string, clause int, size int")
    grams = F.array(*[F.lit(g) for g in sorted({c[0] for c in clauses})])
    # The one-element array makes Spark lower-case each text once.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(grams, lambda g: F.contains(text, g)))[0]
    postings = rows.select("key", F.explode(held).alias("gram"))
    complete = postings.join(F.broadcast(wanted), "gram").groupBy("key", "kind", "clause", "size").agg(
        F.size(F.collect_set("gram")).alias("held")
    )
    return complete.filter("held = size").groupBy("key").agg(F.collect_set("kind").alias("rules"))


def _spans(rule: Rule, order: int) -> Column:
    """Places of a rule's matches in ``text``, in code points: the texts between matches give the offsets."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    pairs = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"))
    span = "struct<start:int,order:int,kind:string,end:int>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        value = F.regexp_extract(pair["match"], rule.pattern, rule.group) if rule.group else pair["match"]
        found = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        long = F.coalesce(F.length(value) >= rule.least, F.lit(False))
        spans = F.when(long, F.concat(state["spans"], found)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pairs, begin, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: start, order, kind and end of every match, by start, then by the order of the rules.

    ``docs`` needs ``text`` and ``doc_id``; all columns stay, save a ``secrets`` column that it may have had.
    Matches of one rule don't overlap, those of different rules may.  Places count code points,
    ends are exclusive.  A null or empty text has no secrets.  The trigram index only decides
    where to look: repeated rows and ids, or equal hashes of different rows, change nothing.
    """
    rows = docs.drop("secrets")
    key = F.xxhash64("doc_id", "text").alias("key")
    found = _candidates(docs.select(key, "text"), rules)
    free = {rule.kind for rule in rules if frozenset() in trigram_query(rule.pattern)}
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = [
        F.when(F.col("text").isNotNull() & (F.lit(True) if rule.kind in free else F.array_contains("rules", rule.kind)),
               _spans(rule, order)).otherwise(none)
        for order, rule in enumerate(rules)
    ]
    joined = rows.select(F.struct("*").alias("own"), "text", key).join(found, "key", "left")
    return joined.select("own.*", F.sort_array(F.concat(*spans)).alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns stay as they are."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", begin, step, rest)).otherwise(F.col("text"))
    found = find_secrets(docs.select("doc_id", "text", F.struct("*").alias("own")), rules).withColumn("text", masked)
    return found.select(*[F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns])
