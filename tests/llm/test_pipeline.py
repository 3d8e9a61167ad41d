import random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from plumeline.scratch import materialize
from tests.llm.documents import documents, make_edge_case_documents, generate_text


def write_tables(spark, data_dir, docs, trusted_ids):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in trusted_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(7)
    clean_texts = {
        doc_id: "\n".join(generate_text(rng, 100) for _ in range(3))
        for doc_id in range(1000, 1040)
    }
    unique_text = generate_text(rng, 70)
    excerpt = clean_texts[1002][30:430]
    # Synthetic low-quality and duplicate documents.
    dirty_texts = {
        2000: "$$$ ".join(generate_text(rng, 400).split()),
        2001: clean_texts[1000],
        2002: f"{unique_text}\n{clean_texts[1000].splitlines()[1]}",
        2003: clean_texts[1001].replace("\n", " and "),
        2004: f"[{excerpt}] {unique_text[::-1]}",
    }
    docs = documents(
        spark,
        [*(clean_texts | dirty_texts).items(), *make_edge_case_documents()],
        ["kept", "spans", "removed_lines"],
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    write_tables(spark, tmp_path, docs, [*clean_texts, 100])

    changes_per_stage = [
        {2000: None},
        {2001: None, 2002: unique_text},
        {2003: None},
        {2004: f"[] {unique_text[::-1]}"},
    ]
    expected, input_dtypes = clean_texts | dirty_texts, docs.dtypes
    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_per_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert {
            row.doc_id: row.text
            for row in rows
            if row.doc_id in clean_texts | dirty_texts
        } == expected
        assert all(
            row.n_chars == len(row.text) and row.kept == row.spans == "extra"
            for row in rows
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert packed_df.where("piece = 0").count() == len(rows)


def test_removes_only_duplicate_lines_from_large_document(spark):
    lines = [f"line {i} of a text that is made up for the test" for i in range(100_000)]
    duplicate_lines = [*lines[:2], *lines[50_000:50_003], lines[-1]]
    docs = documents(spark, [(1, "\n".join(duplicate_lines)), (2, "\n".join(lines))])
    rows = corpus_pipeline.remove_copied_lines(spark, docs, "").collect()
    assert {row.doc_id: row.text.split("\n") for row in rows} == {
        1: duplicate_lines,
        2: lines[2:50_000] + lines[50_003:-1],
    }


def test_line_dedup_drops_duplicate_of_short_document(spark):
    docs = documents(spark, [(1, "Two words"), (2, "Two words")])
    assert [
        tuple(row)
        for row in corpus_pipeline.remove_copied_lines(spark, docs, "").collect()
    ] == [(1, "Two words")]


def test_pipeline_packs_most_sample_documents(spark, small_dir):
    packed_pdf = corpus_pipeline.run(spark, small_dir).toArrow().to_pandas()
    assert 140 <= packed_pdf.doc_id.nunique() < 190
    assert packed_pdf.groupby("sequence_id").length.sum().max() <= 2048
    assert (packed_pdf.ids.map(len) == 4 * packed_pdf.length).all()


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
