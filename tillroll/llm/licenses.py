"""Licence detection with a positional index of the notices' rarest words, in built-in functions only.

Every word of the notices gets its inverse document frequency in the corpus. Each template is indexed under its
rarest words. Where a file has such a word, each posting tells where that template would have to start; postings
that agree on the start are a match, provided that the template's key phrases stand there as well.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import with_struct_fields
from tillroll.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from tillroll.llm.words import SEPARATOR_PATTERN, split_words
from tillroll.session import materialize

MIN_SCORE = 0.6
SLACK_WORDS = 6
# The index is part of the query plan.
MAX_POSTINGS = 100_000

# A template is indexed under its rarest words until they carry this share of its IDF, or are this many.
_RARE_SHARE = 0.8
_RARE_WORDS = 12
_POSTING_SCHEMA = "term string, template int, label string, offset int, weight double, is_key boolean, key_count int"


def _tokenize(text: str) -> list[str]:
    return [word for word in re.split(SEPARATOR_PATTERN, text.lower()) if word]


def _typed_literal(value, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """The smoothed IDF of each word of ``vocabulary``, over all documents."""
    words = split_words(F.lower("text"))
    present = F.array_distinct(
        F.filter(words, lambda word: word.isin(*sorted(vocabulary)))
    )
    # Every document also counts for the empty word, which gives their number.
    counts = dict(
        docs.select(F.explode(F.array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    family_names: Mapping[str, str] = FAMILY_NAMES,
    min_score: float = MIN_SCORE,
    slack_words: int = SLACK_WORDS,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``mentions`` and ``notices`` for every row; other columns are ignored.

    ``mentions`` lists every ``start`` (in words from 0) of one of the ``family_names``, with its ``label``. ``notices``
    has the best match for each label of the ``templates``. Its ``score`` is the share, by IDF, of the template's rare
    words that stand in place; up to ``slack_words`` may have been added or left out between them. Words are runs of
    letters, digits and non-ASCII characters, compared in lower case. A null or empty text has none. Rows with a
    null or repeated id are each scanned on their own.
    """
    families = {
        " ".join(_tokenize(name)): label for name, label in family_names.items()
    }
    vocabulary = {
        word
        for text in (*families, *(template.text for template in templates))
        for word in _tokenize(text)
    }
    idf = compute_idf(docs, vocabulary)
    postings = [
        posting
        for number, template in enumerate(templates)
        for posting in _postings(number, template, idf)
    ]
    if len(postings) > MAX_POSTINGS:
        raise ValueError(
            f"the templates make more than {MAX_POSTINGS} postings; scan for them in several runs"
        )

    worded = with_struct_fields(
        docs.select("doc_id", "text"),
        F.struct(split_words(F.lower("text")).alias("words")),
    )
    places = _find_term_positions(
        {*families, *(posting["term"] for posting in postings)}, idf
    )
    placed = with_struct_fields(worded, F.struct(places.alias("places")))
    # Without any key phrase or family name, a file's rare words can lead to nothing.
    telling = {
        *families,
        *(posting["term"] for posting in postings if posting["is_key"]),
    }
    kept = F.when(
        F.exists("places", lambda place: place.term.isin(*telling)), F.col("places")
    ).otherwise(F.array())
    files = placed.select(
        F.monotonically_increasing_id(), "doc_id", F.size("words").cast("long"), kept
    )
    files = materialize(files.toDF("file", "doc_id", "n_words", "places"), "places")

    index = docs.sparkSession.range(1).select(
        F.inline(_typed_literal(postings, f"array<struct<{_POSTING_SCHEMA}>>"))
    )
    hits = files.select("file", F.inline("places")).join(F.broadcast(index), "term")
    family = _typed_literal(families, "map<string, string>")
    labels = F.transform("places", lambda place: F.try_element_at(family, place.term))
    named = F.arrays_zip(F.col("places.start").alias("start"), labels.alias("label"))
    return files.join(
        _match_notices(hits, min_score, slack_words), "file", "left"
    ).select(
        "doc_id",
        "n_words",
        F.sort_array(F.filter(named, lambda mention: mention.label.isNotNull())).alias(
            "mentions"
        ),
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _postings(
    number: int, template: LicenseTemplate, idf: Mapping[str, float]
) -> list[dict]:
    """Where a template has its rarest words, with their shares of the score, and where its key phrases start."""
    words = _tokenize(template.text)
    if not template.key_phrases:
        raise ValueError(f"the template for {template.label} needs a key phrase")
    by_rarity = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
    carried = list(accumulate((idf[words[offset]] for offset in by_rarity), initial=0))
    rarest = [
        offset
        for offset, before in zip(by_rarity[:_RARE_WORDS], carried)
        if before < _RARE_SHARE * carried[-1]
    ]
    total = sum(idf[words[offset]] for offset in rarest)
    terms = [
        {
            "term": words[n],
            "offset": n,
            "weight": idf[words[n]] / total,
            "is_key": False,
        }
        for n in rarest
    ]
    for phrase in {tuple(_tokenize(phrase)) for phrase in template.key_phrases}:
        offsets = [
            n for n in range(len(words)) if tuple(words[n : n + len(phrase)]) == phrase
        ]
        if not phrase or not offsets:
            raise ValueError(
                f"the key phrase {' '.join(phrase)!r} is not part of the template for {template.label}"
            )
        terms.append(
            {
                "term": " ".join(phrase),
                "offset": offsets[0],
                "weight": 0.0,
                "is_key": True,
            }
        )
    shared = {
        "template": number,
        "label": template.label,
        "key_count": len(terms) - len(rarest),
    }
    return [term | shared for term in terms]


def _find_term_positions(terms: set[str], idf: Mapping[str, float]) -> Column:
    """Each ``start`` of a ``term`` in the column ``words``. A phrase is tried only where its rarest word stands."""
    by_rarest_word: dict[str, list[dict]] = {}
    for term in sorted(terms):
        words = term.split(" ")
        rarest = max(words, key=idf.get)
        by_rarest_word.setdefault(rarest, []).append(
            {"term": term, "words": words, "offset": words.index(rarest)}
        )
    lookup = _typed_literal(
        by_rarest_word,
        "map<string, array<struct<term string, words array<string>, offset int>>>",
    )

    def terms_at(word: Column, position: Column) -> Column:
        def stands_here(term: Column) -> Column:
            around = F.slice("words", position - term.offset + 1, F.size(term.words))
            return F.when(term.offset <= position, around == term.words)

        def place(term: Column) -> Column:
            return F.struct(
                term.term.alias("term"), (position - term.offset).alias("start")
            )

        return F.when(
            word.isin(*by_rarest_word),
            F.transform(F.filter(lookup[word], stands_here), place),
        )

    return F.flatten(F.array_compact(F.transform("words", terms_at)))


def _match_notices(hits: DataFrame, min_score: float, slack_words: int) -> DataFrame:
    """Intersect postings by the start that they imply. Bands overlap, so starts within the slack share one."""
    band = F.floor((F.col("start") - F.col("offset")) / max(slack_words, 1))
    banded = hits.withColumn(
        "band", F.explode(F.array(band, band + min(slack_words, 1)))
    )
    agreeing = banded.groupBy("file", "label", "template", "key_count", "band").agg(
        F.sort_array(
            F.collect_set(F.struct("offset", "term", "is_key", "weight"))
        ).alias("terms"),
        F.min("start").alias("start"),
    )
    score = F.round(
        F.aggregate("terms", F.lit(0.0), lambda total, term: total + term.weight), 6
    )
    has_keys = F.size(F.filter("terms", lambda term: term.is_key)) == F.col("key_count")
    matches = agreeing.withColumn("score", score).filter(
        has_keys & (F.col("score") >= min_score)
    )
    best = matches.groupBy("file", "label").agg(
        F.min(F.struct(-F.col("score"), "start", "score")).alias("best")
    )
    notice = F.struct("label", "best.start", "best.score")
    return best.groupBy("file").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
