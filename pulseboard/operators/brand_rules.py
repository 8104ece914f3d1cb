"""Brand and industry of a text by an ordered rule table.

A rule matches the lower-cased text when any of its ``anywhere`` terms is a
substring, when any of its ``words`` terms occurs with no letter, digit or
underscore (Unicode included) right before or after it, or when its ``regex`` is
found anywhere. The matching rule with the lowest priority wins, whatever the
positions of the terms; no match gives (Unknown, Uncategorized).

The rule table is data. It is validated, read once, and compiled
into a few regular expressions: the terms are split into prefix-free families and
each family becomes one trie-shaped pattern inside a zero-width lookahead, so one
``regexp_extract_all`` scan of the text reports every term occurrence of that
family (at most one per position, since no term of a family is a prefix of
another). Terms map to their rules' priorities and the lowest wins. The cost grows
with the text's length, not with the number of rules, and the classification is a
per-row projection -- no join and no shuffle, in batch or in a stream.
"""

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.lookup import literal_lookup
from pulseboard.schemas import BRAND_RULES

# Rules with this priority or higher are the generic keyword fallbacks.
FALLBACK_PRIORITY = 900

# Label given when no rule matches.
UNKNOWN_BRAND = "Unknown"
UNKNOWN_CATEGORY = "Uncategorized"

# A character that makes a word boundary impossible when it touches a term.
_WORD_CHAR = r"[\p{L}\p{N}_]"


class RuleTableError(ValueError):
    """The rule table has problems and must not be used for enrichment."""


@dataclass(frozen=True)
class BrandRule:
    priority: int
    brand: str
    category: str
    anywhere: tuple = ()
    words: tuple = ()
    regex: str | None = None


def _pattern_char(ch: str) -> str:
    return ch if ch.isascii() and ch.isalnum() else "\\x{%X}" % ord(ch)


def prefix_free_families(terms) -> list[list[str]]:
    """Split terms into families in which no term is a prefix of another."""
    families: list[list[str]] = []
    for t in sorted(set(terms), key=lambda x: (len(x), x)):
        for fam in families:
            if not any(t.startswith(o) or o.startswith(t) for o in fam):
                fam.append(t)
                break
        else:
            families.append([t])
    return families


def trie_pattern(terms) -> str:
    """A regex matching exactly the given prefix-free terms, factored as a trie so
    each text position is tested against distinct next characters only."""
    root: dict = {}
    for t in terms:
        node = root
        for ch in t:
            node = node.setdefault(ch, {})

    def emit(node: dict) -> str:
        alts = [_pattern_char(ch) + emit(child) for ch, child in sorted(node.items())]
        if not alts:
            return ""
        return alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"

    return emit(root)


def _is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in ("L", "N")


def _bounded_in(inner: str, outer: str) -> bool:
    """Does ``inner`` occur in ``outer`` with non-word characters (or the ends of
    ``outer``) on both sides? Then every bounded match of ``outer`` holds a bounded
    match of ``inner``."""
    start = outer.find(inner)
    while start >= 0:
        end = start + len(inner)
        if (start == 0 or not _is_word_char(outer[start - 1])) and (end == len(outer) or not _is_word_char(outer[end])):
            return True
        start = outer.find(inner, start + 1)
    return False


def essential_terms(rule: BrandRule) -> tuple[tuple, tuple]:
    """(anywhere, words) of a rule without the terms another of its terms already
    implies: an anywhere term holding another anywhere term, a words term holding
    an anywhere term, or a words term holding another words term between word
    boundaries (``"acme co"`` when ``"acme"`` is a word of the same rule). The rule
    matches exactly the same texts."""
    anywhere = sorted(set(rule.anywhere))
    words = sorted(set(rule.words))
    kept_anywhere = tuple(t for t in anywhere if not any(o != t and o in t for o in anywhere))
    kept_words = tuple(
        t for t in words
        if not any(o in t for o in kept_anywhere) and not any(o != t and _bounded_in(o, t) for o in words)
    )
    return kept_anywhere, kept_words


def _term_priorities(rules: list[BrandRule], kind: str) -> dict[str, list[int]]:
    out: dict[str, set] = {}
    for r in rules:
        anywhere, words = essential_terms(r)
        for t in anywhere if kind == "anywhere" else words:
            out.setdefault(t, set()).add(r.priority)
    return {t: sorted(p) for t, p in out.items()}


# Scan patterns: anywhere terms at any position; words terms with no word character
# right before or after them.
_ANYWHERE_SCAN = "(?=(TERMS))"
_WORDS_SCAN = f"(?=(?<!{_WORD_CHAR})(TERMS)(?!{_WORD_CHAR}))"


def matched_priority_list(lower_text: Column, rules: list[BrandRule], anywhere_only: bool = False) -> Column:
    """Array (with repeats) of the priorities of every rule matching an already
    lower-cased text."""
    kinds = [("anywhere", _ANYWHERE_SCAN)] + ([] if anywhere_only else [("words", _WORDS_SCAN)])
    parts = []
    for kind, scan in kinds:
        index = _term_priorities(rules, kind)
        if not index:
            continue
        priorities = literal_lookup(index, "array<int>")
        for family in prefix_free_families(index):
            found = F.regexp_extract_all(lower_text, F.lit(scan.replace("TERMS", trie_pattern(family))), 1)
            parts.append(F.flatten(F.transform(found, priorities)))
    if not anywhere_only:
        for r in rules:
            if r.regex is not None:
                parts.append(F.when(lower_text.rlike(r.regex), F.array(F.lit(r.priority))).otherwise(F.array().cast("array<int>")))
    if not parts:
        return F.array().cast("array<int>")
    return F.coalesce(F.concat(*parts), F.array().cast("array<int>")) if len(parts) > 1 else F.coalesce(parts[0], F.array().cast("array<int>"))


def _no_match() -> Column:
    return F.struct(
        F.lit(None).cast("int").alias("priority"),
        F.lit(UNKNOWN_BRAND).alias("brand"),
        F.lit(UNKNOWN_CATEGORY).alias("category"),
    )


def first_match(lower_text: Column, rules: list[BrandRule], anywhere_only: bool = False) -> Column:
    """Struct (priority, brand, category) of the winning rule (lowest matching
    priority) for an already lower-cased text; null when none matches."""
    if not rules:
        return F.lit(None).cast("struct<priority:int,brand:string,category:string>")
    labels = {str(r.priority): {"priority": r.priority, "brand": r.brand, "category": r.category} for r in rules}
    winner = F.array_min(matched_priority_list(lower_text, rules, anywhere_only))
    return literal_lookup(labels, "struct<priority:int,brand:string,category:string>")(winner.cast("string"))


def classify(text: Column, rules: list[BrandRule]) -> Column:
    """Struct (priority, brand, category) for a raw text; never null: no match, or a
    null text, gives (null, Unknown, Uncategorized)."""
    return F.coalesce(first_match(F.lower(text), rules), _no_match())


def matched_priorities(lower_text: Column, rules: list[BrandRule]) -> Column:
    """Distinct priorities of every rule matching an already lower-cased text."""
    return F.array_distinct(matched_priority_list(lower_text, rules))


def with_rule_match(
    df: DataFrame,
    rules: list[BrandRule],
    text_col: str = "text",
    out: str = "_brand_match",
    anywhere_only: bool = False,
    unknown_when_none: bool = True,
) -> DataFrame:
    """Add struct column ``out`` (priority, brand, category) of the winning rule.

    The text is lower-cased once into its own column first, so the many term tests
    share one lower-cased copy instead of re-computing it per test.
    """
    lowered = df.withColumn("_text_lower", F.lower(F.col(text_col)))
    match = first_match(F.col("_text_lower"), rules, anywhere_only)
    if unknown_when_none:
        match = F.coalesce(match, _no_match())
    return lowered.withColumn(out, match).drop("_text_lower")


def with_brand(df: DataFrame, rules: list[BrandRule], text_col: str = "text") -> DataFrame:
    """Add brand and category columns (the winning rule's labels)."""
    matched = with_rule_match(df, rules, text_col)
    return matched.withColumn("brand", F.col("_brand_match.brand")).withColumn(
        "category", F.col("_brand_match.category")
    ).drop("_brand_match")


def split_rules(rules: list[BrandRule]) -> tuple[list[BrandRule], list[BrandRule]]:
    """(brand-specific rules, generic fallbacks)."""
    specific = [r for r in rules if r.priority < FALLBACK_PRIORITY]
    fallback = [r for r in rules if r.priority >= FALLBACK_PRIORITY]
    return specific, fallback


def validate_rules(rules_df: DataFrame) -> DataFrame:
    """Every problem of a rule table, one row per problem: (priority, problem, detail).

    duplicate_priority, null_field and no_terms concern a whole rule (detail null);
    not_lower and blank_term name the term; bad_regex names the pattern. One scan of
    the table: each rule yields its list of problems, which is then exploded.
    """
    none = F.lit(None).cast("string")
    empty = F.array().cast("array<string>")
    shared = F.when(
        F.col("priority").isNotNull(), F.count(F.lit(1)).over(Window.partitionBy("priority"))
    ).otherwise(F.lit(0))
    r = rules_df.select("priority", "brand", "category", "anywhere", "words", "regex", shared.alias("_shared"))

    def problem(cond: Column, kind: str, detail: Column = none) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("problem"), detail.alias("detail")))

    terms = F.filter(F.concat(F.coalesce("anywhere", empty), F.coalesce("words", empty)), lambda t: t.isNotNull())
    no_terms = (
        (F.coalesce(F.size("anywhere"), F.lit(0)) <= 0)
        & (F.coalesce(F.size("words"), F.lit(0)) <= 0)
        & F.col("regex").isNull()
    )
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("regex"))
    rule_level = F.array(
        problem(F.col("_shared") > 1, "duplicate_priority"),
        problem(F.col("priority").isNull() | F.col("brand").isNull() | F.col("category").isNull(), "null_field"),
        problem(no_terms, "no_terms"),
    )
    not_lower = F.transform(terms, lambda t: problem(t != F.lower(t), "not_lower", t))
    blank = F.transform(terms, lambda t: problem((t == "") | t.rlike(r"(?U)^\s|\s$"), "blank_term", t))
    bad_regex = F.array(problem(F.col("regex").isNotNull() & compiled.isNull(), "bad_regex", F.col("regex")))
    found = F.filter(F.concat(rule_level, not_lower, blank, bad_regex), lambda x: x.isNotNull())
    return r.select("priority", F.explode(found).alias("_p")).select("priority", "_p.problem", "_p.detail")


def load_rules(rules_df: DataFrame, validate: bool = True) -> list[BrandRule]:
    """Read a rule table for compilation. With ``validate`` (the default) a table
    with any problem is refused, so no enrichment job starts on bad rules.

    The table is written by hand and doesn't grow with the texts, so it is read whole."""
    if validate:
        problems = validate_rules(rules_df).collect()
        if problems:
            shown = "; ".join(f"{p['priority']}:{p['problem']}:{p['detail']}" for p in problems[:20])
            raise RuleTableError(f"{len(problems)} problem(s) in the brand rule table: {shown}")
    rows = rules_df.select(*BRAND_RULES.fieldNames()).collect()
    rules = [
        BrandRule(
            priority=int(x["priority"]),
            brand=x["brand"],
            category=x["category"],
            anywhere=tuple(t for t in (x["anywhere"] or []) if t is not None),
            words=tuple(t for t in (x["words"] or []) if t is not None),
            regex=x["regex"],
        )
        for x in rows
        if x["priority"] is not None
    ]
    return sorted(rules, key=lambda b: b.priority)
