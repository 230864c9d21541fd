"""Utilities for any file system that Spark can access. None of them deletes anything."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable
from functools import partial
from itertools import permutations
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`, using the session's configuration."""
    target = _hadoop_path(spark, path)
    return (
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        target,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _open(spark, path)
    return fs.exists(target)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed job."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, marker = _open(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker)


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the names in `folder` that start with `prefix`, stripping it. A missing folder gives an empty list."""
    fs, target = _open(spark, folder)
    if not fs.exists(target):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(target))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def list_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the URI of each file under a path or glob to its modification time in milliseconds.

    Like Spark, this skips names that start with `.` or `_`. Unlike Spark, it includes empty files.
    """
    fs, target = _open(spark, pattern)
    pending = list(fs.globStatus(target) or [])
    if not pending:
        raise FileNotFoundError(f"nothing matches {pattern}")
    files = {}
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending.extend(
                child for child in children if child.getPath().getName()[0] not in "._"
            )
        else:
            files[
                _hadoop_path(spark, status.getPath().toString()).toUri().toString()
            ] = status.getModificationTime()
    return files


def escape_glob_path(uri: str) -> str:
    """Decode `uri` and escape glob metacharacters so that the path matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _open(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, target = _open(spark, path)
    temp_path = _hadoop_path(spark, f"{target.getParent()}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _open(spark, path)
    if not fs.rename(source, _hadoop_path(spark, new_path)):
        raise OSError(f"cannot rename {path} to {new_path}")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, target = _open(spark, folder)
    return fs.getContentSummary(target).getLength()


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, target = _open(spark, path)
    return _resolve_symlinks(fs.makeQualified(target).toString())


def _resolve_symlinks(uri: str) -> str:
    if uri.startswith("file:"):
        return os.path.realpath("/" + uri.removeprefix("file:").lstrip("/"))
    return uri


def _contains_path(folder: str, path: str) -> bool:
    return f"{path}/".startswith(f"{folder.rstrip('/')}/")


def validate_disjoint_paths(spark: SparkSession, *folders: str) -> None:
    """Raise ValueError if any folder equals or is nested inside another."""
    for outer, inner in permutations(
        [_qualify_path(spark, folder) for folder in folders], 2
    ):
        if _contains_path(outer, inner):
            raise ValueError(
                f"an output folder must stand apart, but {outer} and {inner} overlap"
            )


def validate_output_paths(df: DataFrame, *outputs: str | None) -> None:
    """Refuse output folders whose replacement would destroy a file of `rows` or another output.

    An input may have millions of files, so they are sifted where Spark holds their names. Only local
    ones, which may be links, and those that may lie in an output are looked at here.
    """
    spark = df.sparkSession
    # Input files are listed as URIs, so match each folder only up to the first character that may be percent-encoded.
    prefixes = [
        re.match(r"[\w:/.=-]*", _qualify_path(spark, path), re.ASCII)[0]
        for path in outputs
        if path is not None
    ]
    validate_outputs_against_files(
        spark, _input_files(df, ["file:", *prefixes]), *outputs
    )


def _input_files(df: DataFrame, prefix_patterns: list[str]) -> Iterable[str]:
    """Return the input files whose URI starts with a match for any of `prefix_patterns`."""
    jvm_class = partial(getattr, df.sparkSession._jvm)
    scala_files = jvm_class("scala.Predef").genericWrapArray(df._jdf.inputFiles())
    files = jvm_class("java.util.ArrayList")(
        jvm_class("scala.jdk.javaapi.CollectionConverters").asJavaCollection(
            scala_files
        )
    )
    files.removeIf(
        jvm_class("java.util.regex.Pattern")
        .compile(f"^(?!{'|'.join(prefix_patterns)})")
        .asPredicate()
    )
    return files


def validate_outputs_against_files(
    spark: SparkSession, uris: Iterable[str], *outputs: str | None
) -> None:
    """Run the `validate_output_paths` checks on input files that are not yet part of a DataFrame."""
    output_paths = [path for path in outputs if path is not None]
    validate_disjoint_paths(spark, *output_paths)
    folders = [_qualify_path(spark, path) for path in output_paths]
    for file in (_resolve_symlinks(unquote(uri)) for uri in uris):
        for folder in folders:
            if _contains_path(folder, file):
                raise ValueError(f"the output folder {folder} holds the input {file}")
