import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def awkward_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward-docs") / "documents.parquet")
    with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(2).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(awkward_docs):
    return awkward_docs.filter("doc_id = 404")
