"""Rule-based licence detection (after German, Manabe and Inoue, 2010) using Spark SQL built-ins, with no shuffle.

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to known licence
sentence IDs, and the ID sequence is matched against ordered rules. Patterns must match a whole sentence, which
avoids false positives from texts that only mention or negate a licence.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS_PATTERN,
    RULES,
    SENTENCES,
    UNKNOWN_GRANT,
    Rule,
)

_SENTENCE_END = r"""(?<!\b[vV])[.!?]["')\]]*+(?=\s|$)|\n[\t\r ]*+\n"""
_FREE_TEXT = r"(?:\s++[\p{L}\p{N}]++){0,20}?"
_NORMALISATION = [
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\.0\b", ""),
    (r"[^\p{L}\p{N}\n]+", " "),
    (r"(\bversion\s++|\bv ?|(?<=gpl)v)(?=\d)", " "),
    (r" {2,}", " "),
    (r"(?m)^ | $", ""),
]


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = tuple(RULES),
) -> DataFrame:
    """Return each document's `doc_id`, `sentence_ids`, `licenses`, and most restrictive `license` and `category`.

    Both arrays are in order of appearance, and ties between equally restrictive licences go to the first. A grant
    that matches no specific licence is reported as `Unknown`. Texts without a notice, including empty and null texts,
    get empty arrays, a null `license` and the category `none`. Rows are scanned independently, regardless of `doc_id`.
    """
    legal_sentences = F.filter(F.split("text", _SENTENCE_END), _has_legal_keywords)
    tagged_sentences = F.transform(
        legal_sentences,
        lambda sentence: _tag_sentences(
            _apply_replacements(F.lower(sentence), _NORMALISATION), sentence_patterns
        ),
    )
    tagged_text = F.when(
        _has_legal_keywords(F.col("text")), F.array_join(tagged_sentences, "")
    ).otherwise("")
    scanned_df = docs.select(
        "doc_id",
        F.regexp_extract_all(tagged_text, F.lit("<([^>]+)>")).alias("sentence_ids"),
    )

    id_sequence = F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
    matched = _apply_replacements(
        id_sequence,
        [(_build_rule_pattern(rule), f"[{rule.license}]") for rule in rules],
    )
    matched = F.when(F.size("sentence_ids") > 0, matched).otherwise("")
    scanned_df = scanned_df.withColumn(
        "licenses",
        F.array_distinct(F.regexp_extract_all(matched, F.lit(r"\[([^\]]+)\]"))),
    )

    levels = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    level_map = F.map_from_arrays(F.lit(list(levels)), F.lit(list(levels.values())))
    max_level = F.coalesce(
        F.array_max(F.transform("licenses", lambda name: level_map[name])), F.lit(0)
    )
    return scanned_df.withColumn("level", max_level).select(
        *scanned_df.columns,
        F.get(
            F.filter("licenses", lambda name: level_map[name] == F.col("level")), 0
        ).alias("license"),
        F.lit(CATEGORIES)[F.col("level")].alias("category"),
    )


def _has_legal_keywords(text: Column) -> Column:
    return text.rlike(f"(?i){LEGAL_KEYWORDS_PATTERN}")


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )


def _tag_sentences(sentence: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Replace known licence sentences with `<sentence_id>` tags.

    A line break may come from line wrapping or may end a heading with no full stop, so a match can span lines but
    must start and end on a line boundary.
    """
    replacements = [
        (f"(?m)^(?:{_expand_pattern(pattern)})$", f"<{name}>")
        for name, pattern in sentence_patterns.items()
    ]
    return _apply_replacements(
        sentence,
        [*replacements, (rf"\b(?:{_expand_pattern(UNKNOWN_GRANT)})", "<UNKNOWN>")],
    )


def _expand_pattern(pattern: str) -> str:
    return pattern.replace(" ", r"\s++").replace("~", _FREE_TEXT)


def _build_rule_pattern(rule: Rule) -> str:
    terms = (term.partition("?") for term in rule.sentences.split())
    return "".join(
        f"(?:<{re.escape(sentence_id)}>){quantifier}"
        for sentence_id, quantifier, _ in terms
    )
