from collections import Counter

import corpus_pipeline
from platewise.llm.__main__ import main
from platewise.llm.quality import RULES
from platewise.sources.scratch import stage
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, random_words, table
from tests.support import collect_column

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, data_dir, *items: str) -> str:
    benchmark = table(spark, enumerate(items), "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_the_expected_documents(spark, rng, tmp_path):
    def random_line(n_words: int = 80) -> str:
        return " ".join(random_words(rng, n_words, "abcdef"))

    footer = "\n".join(random_line(5) for _ in range(3))
    original = random_line(200)
    item = random_line(20)
    texts = [
        (1, f"{random_line()}\n{footer}"),
        (2, f"{random_line()}\n{footer}"),
        *[(3, original)] * 2,
        (None, random_line()),
        (4, random_line(200_000)),
        (10, None),
        (11, ""),
        (12, " ".join(random_words(rng, 80, "абвгде"))),
        (20, footer),
        (30, f"{original} fade"),
        (40, f"{random_line()} {item}"),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id in (1, 3) else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = corpus.with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    data_dir = write_benchmark(spark, tmp_path, item)

    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (_, apply_filter), dropped_ids in zip(
        filters, [[10, 11, 12], [20], [3, 30], [40]], strict=True
    ):
        filtered = stage(apply_filter(spark, docs, data_dir))
        assert filtered.dtypes == docs.dtypes
        assert Counter(collect_column(filtered, "doc_id") + dropped_ids) == Counter(
            collect_column(docs, "doc_id")
        )
        docs = filtered
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert [row.doc_id for row in docs.collect() if footer in row.text] == [1]
    assert set(collect_column(pack(spark, docs, data_dir), "doc_id")) == {
        1,
        2,
        3,
        4,
        None,
    }


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    rows = [
        (1, "words", None, None, None),
        (2, "123", None, None, None),
        (3, *[None] * 4),
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert collect_multiset(filtered) == {rows[0]: 1}


def test_run_packs_most_sample_documents(spark, tiny_dir):
    segments = corpus_pipeline.run(spark, tiny_dir).collect()
    assert 160 <= len({segment.doc_id for segment in segments}) < 190
    assert all(len(segment.token_ids) == 4 * segment.length for segment in segments)


def test_run_on_empty_tables(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).collect() == []


def test_cli_writes_single_operator_result(spark, tiny_dir, tmp_path):
    main(["quality_rule_ablations", tiny_dir, str(tmp_path / "rules")])
    assert set(
        collect_column(spark.read.parquet(str(tmp_path / "rules")), "rule")
    ) == set(RULES)
