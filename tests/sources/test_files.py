from unittest import mock

import pytest

from minutegauge.sources import files
from minutegauge.sources.files import input_bytes
from tests.building import write_file


@pytest.mark.parametrize("folder", ["plain", "50%25 of März+April"])
def test_input_bytes_sums_input_file_sizes(spark, tmp_path, folder):
    paths = [
        write_file(tmp_path / folder / f"{n}.txt", ["x"] * n) for n in (1, 20, 300)
    ]
    assert input_bytes(spark.read.text(paths[:2])) == 42


def test_input_bytes_limits_filesystem_calls_for_many_files(spark, tmp_path):
    for i in range(500):
        write_file(tmp_path / f"{i}.txt", ["x"])
    with mock.patch.object(
        files, "hadoop_path", wraps=files.hadoop_path
    ) as hadoop_path_spy:
        assert input_bytes(spark.read.text(str(tmp_path))) == 1000
    assert hadoop_path_spy.call_count <= 200


def test_input_bytes_is_zero_without_input_file_list(spark, tmp_path):
    assert input_bytes(spark.range(9)) == 0
    assert input_bytes(spark.readStream.text(str(tmp_path))) == 0
