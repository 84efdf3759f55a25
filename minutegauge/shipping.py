"""Make this library importable on executors, regardless of how it is installed on the driver."""

import io
import os
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from minutegauge.session import built_once
from minutegauge.sources.files import qualify_path, write_small_file
from minutegauge.sources.workspace import get_shared_root

_PACKAGE_DIR = Path(__file__).parent


@built_once
def ship_library() -> None:
    """Distribute the library to the active session's executors, once per SparkContext."""
    spark = SparkSession.active()
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        paths = [sc.environment.get("PYTHONPATH"), str(_PACKAGE_DIR.parent)]
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    elif (
        _PACKAGE_DIR.is_dir()
    ):  # Otherwise it runs from an archive submitted with the application.
        zip_path = (
            f"{get_shared_root(spark)}/minutegauge/library-{uuid.uuid4().hex}.zip"
        )
        write_small_file(spark, zip_path, _zip_sources())
        sc.addPyFile(qualify_path(spark, zip_path))


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
