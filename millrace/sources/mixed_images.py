"""Decode images in any format that Java's ImageIO supports, using Spark's ``image`` source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from millrace.functions.colours import RGB
from millrace.plans.lineage import stage_as_parquet
from millrace.plans.partitions import spread
from millrace.plans.storage import make_scratch_path
from millrace.plans.task_files import write_files


def parse_mixed_images(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with one row per pixel, or one error row per unreadable file.

    The new columns are ``x, y, width, height, red, green, blue, alpha, problem, raw``. The format
    is detected from the content. The data source only reads files, and skips some by name, so the
    bytes are first staged in the shared scratch directory under numeric file names.
    """
    spark = files.sparkSession
    passthrough_cols = files.drop("file_bytes").columns
    numbered = files.select(struct(*passthrough_cols).alias("file"), "file_bytes")
    numbered = stage_as_parquet(
        numbered.withColumn("number", monotonically_increasing_id()), "files"
    )
    staging_dir = make_scratch_path(spark, "pictures")
    write_files(
        numbered.filter("length(file_bytes) > 0").select("number", "file_bytes"),
        staging_dir,
    )
    decoded = spark.read.load(staging_dir, format="image", dropInvalid=True).selectExpr(
        "bigint(substring_index(image.origin, '/', -1)) AS number", "image.*"
    )
    decoded = stage_as_parquet(decoded, "decoded")

    # Pixels are stored as greyscale, BGR or BGRA.
    def build_channel_sql(channel_index: int) -> str:
        position_sql = f"x * nChannels + least({channel_index}, nChannels - 1) + 1"
        return f"int(conv(hex(substring(line, {position_sql}, 1)), 16, 10))"

    # Build the hash joins on IDs and keys only, so image data is streamed with no sort or broadcast.
    file_keys = numbered.select("number", "file").hint("shuffle_hash")
    decoded_ids = decoded.select("number").hint("shuffle_hash")
    scanline_sql = "substring(data, y * width * nChannels + 1, width * nChannels)"
    pixels = (
        spread(decoded, "number")
        .join(file_keys, "number")
        .selectExpr("*", "explode(sequence(0, height - 1)) AS y")
        .selectExpr(
            "file", "y", "width", "height", "nChannels", f"{scanline_sql} AS line"
        )
        .selectExpr("*", "explode(sequence(0, width - 1)) AS x")
        .selectExpr(
            "file.*",
            "x",
            "y",
            "width",
            "height",
            *(f"{build_channel_sql(i)} AS {name}" for i, name in zip((2, 1, 0), RGB)),
            f"if(nChannels = 4, {build_channel_sql(3)}, 255) AS alpha",
        )
    )
    unreadable = numbered.join(decoded_ids, "number", "anti").selectExpr(
        "file.*", "'unreadable picture' AS problem", "file_bytes AS raw"
    )
    return pixels.unionByName(unreadable, allowMissingColumns=True)
