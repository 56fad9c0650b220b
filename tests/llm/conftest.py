import pytest


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark, tmp_path_factory):
    """Checkpoints of the tests go to one folder of their own."""
    folder = str(tmp_path_factory.mktemp("checkpoints"))
    spark.sparkContext.setCheckpointDir(folder)
