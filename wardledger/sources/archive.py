"""Restore archived export files, unchanged, for jobs that read from folders."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, format_string

from wardledger.folders import Folder, Scratch
from wardledger.sources.files import DELIVERY_NAME_FORMAT

FILES_PER_SUBFOLDER = 10_000


def unpack_archive(
    archive_df: DataFrame, folder: Folder, *subfolder_cols: Column
) -> None:
    """Write each archived file under `folder`, named by id because original names are not unique.

    `subfolder_cols` determine each file's subfolder path. Executors write to a sibling staging
    folder and then rename, so readers never see a partial file. Existing files are skipped.
    """
    folder.make()
    subfolder = concat_ws(
        "/", *subfolder_cols, expr(f"file_id DIV {FILES_PER_SUBFOLDER}")
    )
    files_df = archive_df.select(
        subfolder.alias("subfolder"),
        format_string(DELIVERY_NAME_FORMAT, "file_id").alias("name"),
        "content",
    )
    with Scratch(folder.parent, "unpacking") as staging_dir:
        target_uri = folder.arrow_uri
        staging_uri = staging_dir.arrow_uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(target_uri)
            staging_path = f"{FileSystem.from_uri(staging_uri)[1]}/{uuid4().hex}"
            for batch in batches:
                for subfolder in batch["subfolder"].unique():
                    fs.create_dir(f"{root}/{subfolder}")
                for subfolder, name, content in zip(*batch.columns):
                    if not fs.get_file_info(f"{root}/{subfolder}/{name}").is_file:
                        with fs.open_output_stream(staging_path) as file:
                            file.write(content.as_buffer())
                        fs.move(staging_path, f"{root}/{subfolder}/{name}")
                yield batch.select(["name"])

        files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()
