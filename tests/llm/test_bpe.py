import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.bpe import Codec, WordCache, decode_tokens, encode_texts
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "it's",
        "'LL",
        " ",
        "  ",
        "\n",
        " ",
        "\x1c",
        "\u0085",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "é",
        "́",
        "aaaaaaa",
        "!!!!!",
        "12345",
        "</w>",
        "the",
        "ing",
        "👩‍👩‍👧",
        "ﬁ",
        "�",
    ),
]
texts_strategy = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=12
    ).map("".join),
    max_size=8,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return str(Path(queries.get_default_tokenizer_path()).with_name(request.param))


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> Codec:
    return Codec(path)


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=300)
@given(texts=texts_strategy)
def test_encode_and_decode_match_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(library, text) for text in texts
    ]


@settings(max_examples=100)
@given(
    chunks=st.lists(texts_strategy, max_size=4),
    limit_bytes=st.sampled_from([0, 100, 2**20]),
)
def test_encoding_is_independent_of_word_cache_size(
    codec, library, chunks, limit_bytes
):
    cache = WordCache(limit_bytes)
    for chunk in chunks * 2:
        ids = codec.encode(pa.array(chunk, pa.string()), cache)
        assert ids.to_pylist() == [
            reference_round_trip(library, text)[0] for text in chunk
        ]


def test_byte_pair_is_joinable_iff_a_token_contains_it(codec, library):
    vocab_text = " ".join(
        token.removesuffix("</w>")
        for token in library.get_vocab(with_added_tokens=False)
    )
    pairs = {
        left + right: codec.joinable[ord(left), ord(right)]
        for left in "qxzj#Ã"
        for right in "qxzj#©"
    }
    assert pairs == {pair: pair in vocab_text for pair in pairs}
    assert len(set(pairs.values())) == 2


def test_full_documents_match_reference_tokenizer(spark, path, library):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS), "long text, " * 30_000]
        ),
        (None, "nameless"),
        (0, None),
    ]
    encoded = encode_texts(
        make_corpus(spark, rows), path, carry=("doc_id", "text"), with_decoded=True
    )
    assert_same_rows(
        encoded,
        [(doc_id, text, *reference_round_trip(library, text)) for doc_id, text in rows],
    )
    assert_same_rows(decode_tokens(encoded, path), encoded.select("doc_id", "decoded"))
    if library.decoder:
        assert encoded.filter("decoded != nvl(text, '')").isEmpty()


def test_decode_skips_invalid_token_ids(spark, path, library):
    token_id_lists = [None, [], [300, None, -1, 10**6, 158, 400]]
    df = make_corpus(
        spark, enumerate(token_id_lists, 1), "doc_id long, token_ids array<int>"
    )
    assert_same_rows(
        decode_tokens(df, path),
        [(1, ""), (2, ""), (3, library.decode([300, 158, 400]))],
    )
    assert decode_tokens(encode_texts(make_corpus(spark, []), path), path).isEmpty()


def test_rejects_unsupported_tokenizer_config(path, tmp_path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        Codec(str(tmp_path / "random.json"))


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    expected = []
    for row in queries.read_documents(spark, sample_dir("sf0.001")).collect():
        ids, decoded = reference_round_trip(tokenizer, row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, sample_dir("sf0.001")), expected)
