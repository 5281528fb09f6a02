"""Writing tables safely.

Overwriting a folder deletes it before the new files are written, so a job
that reads a folder must never overwrite it or any folder containing it.
Every overwrite here checks its target against the job's inputs first and
raises before anything is deleted.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession


# Schemes under which one S3 bucket can be named.
S3_SCHEMES = ("s3", "s3n", "s3a")


def _normalized(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and path of ``uri`` as Spark resolves it.

    A path without a scheme belongs to the default file system, and a relative
    one to its working folder.
    """
    parsed = urlparse(uri)
    if not parsed.scheme or (parsed.scheme == "file" and not parsed.netloc):
        spark = SparkSession.active()
        path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
        parsed = urlparse(uri)
    scheme = "s3" if parsed.scheme.lower() in S3_SCHEMES else parsed.scheme.lower()
    return scheme, parsed.netloc.lower(), posixpath.normpath(unquote(parsed.path) or "/")


def _inside(child: tuple[str, str, str], parent: tuple[str, str, str]) -> bool:
    if child[:2] != parent[:2]:
        return False
    c, p = child[2], parent[2]
    return c == p or c.startswith(p.rstrip("/") + "/")


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Raise if ``output`` equals, lies inside, or contains any input path."""
    out = _normalized(output)
    for path in inputs:
        src = _normalized(path)
        if _inside(out, src) or _inside(src, out):
            raise ValueError(f"output {output!r} overlaps input {path!r}; refusing to overwrite it")


def paths_read(df: DataFrame) -> set[str]:
    """The tables that the query of ``df`` names, each a folder or a single file.

    They come from the query as written, its subqueries included, so a table is
    found even if the optimizer has no need to read it.
    """
    plan = df._jdf.queryExecution().analyzed()
    inner = plan.subqueriesAll()
    found = set(df.inputFiles())
    for part in (plan, *(inner.apply(i) for i in range(inner.size()))):
        leaves = part.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            relation = leaf.relation() if leaf.getClass().getSimpleName() == "LogicalRelation" else None
            if relation and relation.getClass().getSimpleName() == "HadoopFsRelation":
                roots = relation.location().rootPaths()
                found |= {roots.apply(i).toString() for i in range(roots.size())}
    return found


def overwrite_parquet(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> str:
    """Replace the Parquet table at ``path`` with ``df``; errors propagate.

    The tables that ``df`` reads are always checked; ``inputs`` names others to protect.
    """
    check_output_path(path, [*inputs, *paths_read(df)])
    df.write.mode("overwrite").parquet(path)
    return path
