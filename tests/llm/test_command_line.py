"""Tests for running corpus queries from the CLI."""

from tillbook.llm.__main__ import main
from tillbook.llm.tables import load_corpus


def test_runs_query_and_saves_all_rows(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "texts")
    main(["main_texts", "--data", small_dir, "--save", output_path], spark)
    extracted_df = spark.read.parquet(output_path).filter(
        "n_chars > 0 and text not like '%©%'"
    )
    assert extracted_df.count() == load_corpus(spark, small_dir, "pages").count()
