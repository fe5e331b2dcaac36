import pytest
from pyspark.errors import SparkRuntimeException

from spendloom.llm.stages import Stage, run_stages
from spendloom.sources.store import TableStore
from tests.comparing import collect_rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def sources(spark, tmp_path) -> str:
    spark.range(12).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def make_filter_stage(name: str, condition: str, calls: list[str]) -> Stage:
    def apply_stage(spark, df, source_dir):
        calls.append(name)
        return df.filter(condition)

    return name, apply_stage


def test_failed_run_resumes_after_last_completed_stage(store, sources):
    calls = []
    even_stage = make_filter_stage("even", "doc_id % 2 = 0", calls)
    with pytest.raises(SparkRuntimeException):
        run_stages(
            store,
            [
                even_stage,
                make_filter_stage("small", "assert_true(doc_id < 10) IS NULL", calls),
            ],
            sources,
            "night",
        )
    assert store.names() == ["even"]

    stages = [even_stage, make_filter_stage("small", "doc_id < 5", calls)]
    for _ in range(2):
        assert collect_rows(run_stages(store, stages, sources, "night")) == [
            (0,),
            (2,),
            (4,),
        ]
        assert calls == ["even", "small", "small"]


def test_stage_reruns_when_input_or_run_id_changes(store, sources):
    calls = []
    even_stage = make_filter_stage("even", "doc_id % 2 = 0", calls)
    small_stage = make_filter_stage("small", "doc_id < 5", calls)
    run_stages(store, [even_stage, small_stage], sources, "night")
    extended_stages = [
        make_filter_stage("positive", "doc_id > 0", calls),
        even_stage,
        small_stage,
    ]
    for run_id in ("night", None, None):
        calls.clear()
        assert collect_rows(run_stages(store, extended_stages, sources, run_id)) == [
            (2,),
            (4,),
        ]
        assert calls == ["positive", "even", "small"]
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(store, [even_stage, even_stage], sources)
