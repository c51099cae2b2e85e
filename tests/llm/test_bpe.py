import hashlib
import json
import random
import struct
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, read_records, rows
from tillroll.llm import bpe
from tillroll.llm.bpe import (
    Vocabulary,
    build_lexicon,
    decode,
    encode,
    get_tokenizer_path,
)
from tillroll.llm.lexicon import Lexicon, compile_lexicon
from tillroll.llm.queries import WORD_VOCABULARY, token_digests
from tillroll.llm.texts import Texts


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def round_trip():
    """A callable that returns reference token ids and decoded text from the ``tokenizers`` library."""
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))

    def encode_and_decode(text: str | None) -> tuple[list[int], str]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return ids, reference.decode(ids, skip_special_tokens=False)

    return encode_and_decode


@pytest.fixture(scope="module")
def compiled(tmp_path_factory):
    def compile_and_open(entries: dict) -> Lexicon:
        path = tmp_path_factory.mktemp("lexicon") / "words.arrow"
        path.write_bytes(compile_lexicon(sorted(entries.items())))
        return Lexicon.open(str(path))

    return compile_and_open


def test_corpus_digests_match_reference_tokenizer(spark, round_trip):
    sf_dir, expected = data_dir("sf0.01"), []
    for record in read_records(sf_dir, "documents"):
        ids, text = round_trip(record["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((record["doc_id"], len(ids), *digests))
    assert rows(token_digests(spark, sf_dir)) == sorted(expected)


@pytest.mark.parametrize("lexicon_words", [0, 300, 100_000])
def test_edge_case_texts_match_reference_for_any_lexicon_size(
    spark, vocabulary, round_trip, lexicon_words
):
    rng = random.Random(4)
    fragments = [
        *"aA'sStrel 1²\n.\u0301\u0338\u2003Σßİ漢\x1c",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000).replace(" ", "").replace(",", "").replace(".", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(9000)
        )
    ]
    docs = make_documents_df(spark, texts)
    encoded = encode(
        docs, vocabulary, build_lexicon(docs.union(docs), vocabulary, lexicon_words)
    )
    actual = [
        (row["token_ids"], row["decoded"])
        for row in collect_sorted(decode(encoded, vocabulary))
    ]
    assert actual == list(map(round_trip, texts))


def test_lexicon_contains_repeated_words_counted_across_batches(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "_ENCODED_AT_ONCE", 8)
    monkeypatch.setattr(bpe, "_SUMMED_AT_ONCE", 5)
    texts = [
        " first common ",
        None,
        *(f"common\tonce{i}" for i in range(20)),
        "first<|endoftext|>last",
        "",
    ]
    query_words = Texts.of(pa.array(["common", "first", "last", "once3"]))
    for max_words, expected in (1, [True, False, False, False]), (
        100,
        [True, True, False, False],
    ):
        path = build_lexicon(make_documents_df(spark, texts), vocabulary, max_words)
        assert (
            Lexicon.open(path.removeprefix("file:")).look_up(query_words)[0].tolist()
            == expected
        )


def count_native_calls(action) -> Counter:
    """Run ``action`` and count its C function calls by function name."""
    calls = Counter()
    previous_profiler = sys.getprofile()
    sys.setprofile(
        lambda frame, event, function: event == "c_call"
        and calls.update([function.__name__])
    )
    try:
        action()
    finally:
        sys.setprofile(previous_profiler)
    return calls


def test_rare_words_and_unspaced_text_are_batch_encoded(vocabulary, round_trip):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("aeinrstÉçßЖя7.,", k=rng.randint(1, 20)))
        for _ in range(5000)
    ]
    words += [
        "".join(rng.choices("漢字日本語のです", k=rng.randint(20, 80)))
        for _ in range(200)
    ]
    word_batch = Texts.of(pa.array(words))
    calls = count_native_calls(lambda: vocabulary.encode_words(word_batch))
    assert calls["get_splits"] <= 1 and calls["heappop"] == 0
    assert vocabulary.encode_words(word_batch).to_pylist() == [
        round_trip(word)[0] for word in words
    ]


def test_encoding_matches_reference_across_characters_and_word_lengths(
    vocabulary, round_trip
):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10100)])
    words = [
        f"A{character}{character}!{character}1\u1100{character}가{character}"
        for character in characters
    ]
    words += [
        (unit * size)[:size] for unit in ("a", "the", "!.") for size in range(300)
    ]
    assert vocabulary.encode_words(Texts.of(pa.array(words))).to_pylist() == [
        round_trip(word)[0] for word in words
    ]


@pytest.mark.parametrize("changed", ["normalizer", "pattern"])
def test_vocabulary_respects_custom_normalizer_or_split_pattern(tmp_path, changed):
    config = json.loads(
        Path(get_tokenizer_path(WORD_VOCABULARY)).read_text(encoding="utf-8")
    )
    if changed == "normalizer":
        config["normalizer"] = None
    else:
        config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"\w+|\S"}
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    words = ["Hello...", "abc123", "É's"]
    reference = Tokenizer.from_file(str(path))
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert (
        Vocabulary(str(path)).encode_words(Texts.of(pa.array(words))).to_pylist()
        == expected
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(
    spark, vocabulary, round_trip
):
    encoded = encode(
        with_conflicting_columns(
            make_documents_df(spark, ["Hello"] * 2, doc_id=[None, None])
        ),
        vocabulary,
    )
    assert rows(encoded, "token_ids") == [(tuple(round_trip("Hello")[0]),)] * 2
    assert_conflicting_columns_preserved(decode(encoded, vocabulary), "token_ids")
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert rows(
        decode(encode(make_documents_df(spark, [None]), vocabulary), vocabulary),
        "token_ids",
        "decoded",
    ) == [((), "")]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [([0, None, -1, 10**6, 1],), (None,)], "token_ids array<int>"
    )
    assert rows(decode(token_ids_df, vocabulary), "decoded") == [("",), ('! "',)]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


WORDS = st.text("ab\0é", min_size=1, max_size=5).map(str.encode)


@settings(deadline=None, database=None, max_examples=60)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(WORDS))
def test_lexicon_lookup_matches_compiled_entries(compiled, entries, extra_words):
    query_words = [*extra_words, *entries]
    is_known, ids = compiled(entries).look_up(
        Texts.of(pa.array(query_words, pa.binary()))
    )
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_lexicon_lookup_avoids_binary_search(compiled):
    lexicon = compiled({b"walk": [1], b"walked": [1, 7]})
    words = Texts.of(pa.array(["walked", "walks"]))
    assert count_native_calls(lambda: lexicon.look_up(words))["searchsorted"] == 0
    assert lexicon.look_up(words)[1].to_pylist() == [[1, 7]]


def test_lexicon_shares_suffix_states_and_is_memory_mapped(compiled):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [7], b"ing": [8]}
    lexicon = compiled(
        {
            stem + suffix: [stems[stem], *ids]
            for stem in stems
            for suffix, ids in suffixes.items()
        }
    )
    # Expected states: start (1), stem (4), "e", "i" and "in" (3), end of a suffixed word (1), and final (1).
    assert lexicon.state_count == 10
    assert not lexicon.keys.flags.owndata and not lexicon.keys.flags.writeable
