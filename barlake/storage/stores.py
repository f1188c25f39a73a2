"""Resolve Spark's Hadoop paths to PyArrow filesystems for access from Python.

Only endpoint settings are forwarded. Credentials are kept out of plans and tasks: PyArrow resolves
them from the executor's environment, profile or role.
"""

import re
from collections.abc import Mapping

from pyarrow import fs

# Matches global and per-bucket S3A endpoint settings.
S3A_SETTING_PATTERN = (
    r"^fs\.s3a\.(bucket\..+\.)?"
    r"(endpoint|endpoint\.region|path\.style\.access|connection\.ssl\.enabled)$"
)

# Hadoop paths are not URL-encoded, and local paths use file:/ with a single slash.
_PATH_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?)?(?P<rest>.*)", re.S
)


class ObjectStores:
    """Resolves paths using Hadoop `settings`, caching one client per bucket or host."""

    def __init__(self, settings: Mapping[str, str] | None = None):
        self.settings = dict(settings or {})
        self._clients: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop path to a PyArrow filesystem and the path within it."""
        scheme, host, uri_path = _PATH_PATTERN.fullmatch(path).groups("")
        if scheme in ("", "file"):
            return fs.LocalFileSystem(), uri_path
        if (scheme, host) not in self._clients:
            self._clients[scheme, host] = self._connect(scheme, host)
        filesystem, root = self._clients[scheme, host]
        return filesystem, root.rstrip("/") + uri_path

    def s3_options(self, bucket: str) -> dict[str, object]:
        """Build the PyArrow S3 client options. Per-bucket settings override global ones."""

        def get_setting(name: str) -> str:
            bucket_value = self.settings.get(f"fs.s3a.bucket.{bucket}.{name}")
            return (bucket_value or self.settings.get(f"fs.s3a.{name}", "")).strip()

        scheme, _, endpoint = get_setting("endpoint").rpartition("://")
        ssl_disabled = get_setting("connection.ssl.enabled").lower() == "false"
        path_style_access = get_setting("path.style.access").lower() == "true"
        options = {
            "endpoint_override": endpoint.rstrip("/"),
            "scheme": scheme or ("http" if ssl_disabled else ""),
            "region": get_setting("endpoint.region"),
            "force_virtual_addressing": bool(endpoint) and not path_style_access,
        }
        return {name: value for name, value in options.items() if value}

    def _connect(self, scheme: str, host: str) -> tuple[fs.FileSystem, str]:
        if scheme not in ("s3", "s3a"):
            return fs.FileSystem.from_uri(f"{scheme}://{host}/")
        if options := self.s3_options(host):
            return fs.S3FileSystem(**options), host
        # With no options configured, let PyArrow resolve the bucket's region.
        return fs.FileSystem.from_uri(f"s3://{host}/")
