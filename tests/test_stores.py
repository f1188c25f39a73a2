"""Test passing Spark's object store config to PyArrow, using fake endpoints and no network."""

from unittest.mock import patch

import pytest
from pyarrow import fs

from barlake.session import get_object_stores, overridden
from barlake.storage.stores import ObjectStores

S3A_CONF = {
    "fs.s3a.endpoint": "https://s3.example/",
    "fs.s3a.path.style.access": "true",
    "fs.s3a.bucket.in.house.endpoint": "store.example:9000",
    "fs.s3a.bucket.in.house.connection.ssl.enabled": "false",
    "fs.s3a.bucket.hosted.path.style.access": "false",
    "fs.s3a.bucket.hosted.endpoint.region": "north-1",
}
DEFAULT_S3_OPTIONS = {"endpoint_override": "s3.example", "scheme": "https"}


@pytest.mark.parametrize(
    ("bucket", "options"),
    [
        ("lake", DEFAULT_S3_OPTIONS),
        ("in.house", {"endpoint_override": "store.example:9000", "scheme": "http"}),
        (
            "hosted",
            {
                **DEFAULT_S3_OPTIONS,
                "region": "north-1",
                "force_virtual_addressing": True,
            },
        ),
    ],
)
def test_session_s3_endpoint_is_passed_to_pyarrow(spark, bucket, options):
    with overridden(spark, S3A_CONF):
        stores = get_object_stores(spark)
    with patch.object(fs, "S3FileSystem") as mock_s3:
        for key in ("ticker=A U/1.parquet", "ticker=%5EA/2?.parquet"):
            path = f"{bucket}/{key}"
            assert stores.locate(f"s3a://{path}") == (mock_s3.return_value, path)
    mock_s3.assert_called_once_with(**options)


def test_credentials_are_not_sent_to_tasks(spark):
    # Dummy credentials.
    secrets = {"fs.s3a.secret.key": "hush", "fs.s3a.bucket.lake.session.token": "hush"}
    with overridden(spark, S3A_CONF | secrets):
        assert "hush" not in get_object_stores(spark).settings.values()


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_local_paths_preserve_special_characters(prefix):
    filesystem, path = ObjectStores().locate(f"{prefix}/a b/ticker=%5EA/c:d#1")
    assert (
        isinstance(filesystem, fs.LocalFileSystem) and path == "/a b/ticker=%5EA/c:d#1"
    )
