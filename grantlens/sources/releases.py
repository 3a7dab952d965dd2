"""Atomic publishing of multiple datasets as a versioned release.

An output directory contains numbered releases, such as ``release=000001``, and the highest is current.
Each run writes to a hidden staging directory and renames it on success. A rerun therefore supersedes
the current data without deleting anything, and an interrupted run has no visible effect. Previous
releases are retained as an audit trail.

Each release has a manifest of all current datasets, including those carried forward from previous
releases. This lets jobs share a directory: each replaces its own datasets without affecting the others.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from grantlens.distributed.concurrency import run_concurrently
from grantlens.distributed.files import Location
from grantlens.distributed.staging import create_scratch_dir
from grantlens.sources.formats import FORMATS, read_files, write_files

_MANIFEST = "_manifest.json"
_log = logging.getLogger(__name__)


class PublishedDataset(NamedTuple):
    """A dataset's path relative to the output directory and the group of jobs allowed to replace it."""

    path: str
    owner: str | None


def list_folder_numbers(spark: SparkSession, root: str, label: str) -> list[int]:
    """Return the numbers of the ``<label>=<number>`` directories in `root`, in ascending order."""
    name_parts = (name.partition("=") for name in Location(spark, root).children())
    return sorted(
        int(number) for prefix, _, number in name_parts if prefix == label and number
    )


@contextmanager
def appearing_at_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to `path` if the block succeeds."""
    staging_dir = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_dir
    Location(spark, staging_dir).move_to(Location(spark, path))
    _log.info("stored %s", path)


def get_current_release(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest committed release, or None if there are no releases."""
    numbers = list_folder_numbers(spark, output_dir, "release")
    return f"{output_dir}/{_format_release_name(numbers[-1])}" if numbers else None


def get_current_datasets(
    spark: SparkSession, output_dir: str
) -> dict[str, PublishedDataset]:
    """Return the current datasets by name, falling back to a directory listing if there is no manifest."""
    release_dir = get_current_release(spark, output_dir)
    if release_dir is None:
        return {}
    manifest = Location(spark, f"{release_dir}/{_MANIFEST}")
    if manifest.exists():
        return {
            name: PublishedDataset(**entry)
            for name, entry in json.loads(manifest.read_text()).items()
        }
    return {
        child.rpartition(".")[0]: PublishedDataset(
            f"{release_dir.rpartition('/')[2]}/{child}", None
        )
        for child in Location(spark, release_dir).children()
        if child.rpartition(".")[2] in FORMATS
    }


def publish(
    datasets: Mapping[str, DataFrame],
    output_dir: str | None,
    file_format: str = "parquet",
    *,
    owner: str | None = None,
    replace: bool = True,
    amend: bool = False,
    partition_by: Sequence[str] = (),
    before_release: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Write the datasets as one release, each to ``<name>.<format>``, and read them back.

    The release replaces all previous datasets with the same `owner`, which defaults to the first dataset's
    name. With `amend`, only datasets with matching names are replaced. A name used by another owner raises
    FileExistsError. Without `output_dir`, a scratch directory is used. The `before_release` hook receives
    the populated staging directory and can validate it or add files before the commit.
    """
    spark = next(iter(datasets.values())).sparkSession
    output_dir, owner = output_dir or create_scratch_dir(spark), owner or next(
        iter(datasets)
    )
    if not replace and any(
        name[0] not in "_." for name in Location(spark, output_dir).children()
    ):
        raise FileExistsError(
            f"{output_dir} is not empty; ask to replace it to publish there"
        )
    release_name = _format_release_name(
        max(list_folder_numbers(spark, output_dir, "release"), default=0) + 1
    )
    existing = get_current_datasets(spark, output_dir)
    if conflicts := [
        name
        for name in datasets
        if name in existing and existing[name].owner not in (owner, None)
    ]:
        raise FileExistsError(
            f"the datasets {conflicts} in {output_dir} belong to another job"
        )
    manifest = {
        name: entry for name, entry in existing.items() if amend or entry.owner != owner
    }
    manifest |= {
        name: PublishedDataset(f"{release_name}/{name}.{file_format}", owner)
        for name in datasets
    }

    def write_dataset(name: str) -> None:
        write_files(
            datasets[name],
            f"{staging_dir}/{name}.{file_format}",
            file_format,
            partition_by,
        )

    with appearing_at_once(spark, f"{output_dir}/{release_name}") as staging_dir:
        run_concurrently(spark, datasets, write_dataset)
        entries = {name: entry._asdict() for name, entry in manifest.items()}
        Location(spark, f"{staging_dir}/{_MANIFEST}").write_text(
            json.dumps(entries, indent=2)
        )
        if before_release is not None:
            before_release(staging_dir)
    return {
        name: read_files(
            spark, f"{output_dir}/{manifest[name].path}", file_format, df.schema
        )
        for name, df in datasets.items()
    }


def publish_dataset(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish a single Parquet dataset and read it back."""
    return publish({name: df}, output_dir)[name]


def _format_release_name(number: int) -> str:
    return f"release={number:06d}"
