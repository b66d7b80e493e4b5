from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.operators.materialize import write_scratch_table
from tests.llm.support import make_corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, sample_dir):
    rows = queries.read_documents(spark, sample_dir("sf0.001")).collect()
    exact_dup_source, near_dup_source = sorted(
        {row.text[:200]: row for row in rows}.values(), key=lambda row: row.n_chars
    )[-2:]
    injected_rows = [
        (1000, exact_dup_source.text, None, None, None),
        (1001, near_dup_source.text + " more", *near_dup_source[2:]),
        (1002, "12345 !!!", "en", "src0", 9),
        (None, None, None, None, None),
    ]
    docs, stage_outputs = (
        make_corpus(spark, [*rows, *injected_rows, rows[0]], SCHEMA),
        {},
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_scratch_table(stage(spark, docs, sample_dir("sf0.001")), name)
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert docs.dtypes == expected_dtypes

    lang_identified, exact_deduped, near_deduped, sampled = stage_outputs.values()
    assert (
        lang_identified[1000].lang == exact_dup_source.lang
        and not {1002, None} & lang_identified.keys()
    )
    assert len(lang_identified) >= 0.99 * len(rows)
    assert sorted(row.text for row in exact_deduped.values()) == sorted(
        {row.text for row in lang_identified.values()}
    )
    assert 1000 in exact_deduped and 1001 in exact_deduped and 1001 not in near_deduped
    assert (
        sampled.keys() < near_deduped.keys()
        and 0.3 < len(sampled) / len(near_deduped) < 0.7
    )


def test_pipeline_outputs_token_ids_for_full_documents(spark, sample_dir):
    texts = dict(
        queries.read_documents(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    rows = corpus_pipeline.run(spark, sample_dir("sf0.001")).collect()
    assert rows and all(
        row.token_ids == tokenizer.encode(texts[row.doc_id]).ids for row in rows
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    make_corpus(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
