"""Reports on post media: types, storage locations and missing downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    sequence,
    size,
    split,
    when,
)

from postmill.functions import cleaning
from postmill.functions.text import is_non_empty
from postmill.operators.feed import get_latest_events


def category_cube(store: DataFrame) -> DataFrame:
    """Aggregate posts by category and media type, with subtotals and a grand total."""
    image = when(is_non_empty(col("image_src")), col("image_src"))
    return store.cube("category", "is_video").agg(
        (grouping("category") == 1).alias("all_categories"),
        (grouping("is_video") == 1).alias("all_media"),
        count("*").alias("n_posts"),
        count_distinct(image).alias("n_images"),
        count_if(col("downloaded") == 1).alias("n_downloaded"),
        avg("follower_count").alias("mean_followers"),
        F.max("follower_count").alias("max_followers"),
    )


def folder_usage(store: DataFrame) -> DataFrame:
    """Count downloads and duplicate images per folder, including its subfolders."""
    downloads = store.where(
        (col("downloaded") == 1)
        & is_non_empty(col("image_src"))
        & col("save_location").startswith("/")
    )
    depth = col("depth")
    folder = concat(lit("/"), array_join(F.slice("pieces", 1, depth), "/"))
    return (
        downloads.select(
            "image_src", array_remove(split("save_location", "/"), "").alias("pieces")
        )
        .withColumn("depth", explode(sequence(lit(0), size("pieces"))))
        .groupBy(folder.alias("folder"), depth)
        .agg(
            count_if(depth == size("pieces")).alias("n_direct"),
            count("*").alias("n_posts"),
            count_distinct("image_src").alias("n_images"),
        )
        .withColumn("n_redundant", col("n_posts") - col("n_images"))
    )


def find_missing_downloads(events: DataFrame, store: DataFrame) -> DataFrame:
    """Find images that are pending in a post's latest event and have never been downloaded."""
    downloaded_images = (
        events.select("image_src", "downloaded")
        .union(store.select("image_src", "downloaded"))
        .where(col("downloaded") == 1)
        .select("image_src")
        .distinct()
    )
    return (
        get_latest_events(events)
        .where((col("downloaded") == 0) & is_non_empty(col("image_src")))
        .groupBy("image_src")
        .agg(
            count("*").alias("n_posts"),
            F.max("ts").alias("last_tried"),
            F.max(cleaning.follower_count(col("follower_count"))).alias(
                "max_followers"
            ),
        )
        .join(downloaded_images, "image_src", "left_anti")
    )
