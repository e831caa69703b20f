import random
import re
from fractions import Fraction

from pyspark.sql.functions import array_join, col

from postmill.functions.text import parse_tags
from postmill.operators.clean import clean, missing_fields
from postmill.schema import RAW_POST_SCHEMA
from tests.rows import multiset, make_df, post, rows


def clean_field_values(spark, field, values, *extra_columns):
    """Map each raw value to its cleaned value, or to a tuple that also includes ``extra_columns``."""
    raw_df = make_df(spark, [{field: value} for value in values], {field: "string"})
    result = (
        clean(raw_df.withColumn("raw", col(field)))
        .select("raw", field, *extra_columns)
        .collect()
    )
    return {row[0]: row[1:] if extra_columns else row[1] for row in result}


def test_parses_follower_counts(spark):
    expected = {
        "123": 123,
        "10k": 10_000,
        "2M": 2_000_000,
        "1.5k": 1500,
        "8.2M": 8_200_000,
        "1.9": 1,
        "1.23456k": 1234,
        " 12 k ": 12_000,
        "3000M": 3_000_000_000,
        "0" * 40 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        "User Info Error": 0,
    }
    invalid_values = [
        "10K",
        "-5",
        "1,204",
        "1.",
        ".5",
        "k",
        "1kM",
        "5\n",
        "\t5",
        "٥",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*invalid_values, str(2**63), "9223372036855M", " User Info Error"]
    )
    assert clean_field_values(spark, "follower_count", expected) == expected


def test_follower_counts_match_exact_arithmetic(spark):
    def parse_exact_count(text):
        match = re.fullmatch(r" *([0-9]+(?:\.[0-9]+)?) *([kM]?) *", text)
        if not match:
            return None
        count = int(Fraction(match[1]) * {"": 1, "k": 10**3, "M": 10**6}[match[2]])
        return count if count < 2**63 else None

    rng = random.Random(1)
    numbers = (
        "".join(rng.choices("0123456789999.", k=rng.randint(1, 24)))
        for _ in range(3000)
    )
    texts = {number + rng.choice(["", "k", "M", " M ", "k5"]) for number in numbers}
    assert clean_field_values(spark, "follower_count", texts) == {
        text: parse_exact_count(text) for text in texts
    }


def test_story_videos_are_normalized_to_video(spark):
    expected = {
        "image": ("image", False),
        "video": ("video", True),
        "multi-video(story page format)": ("video", True),
        "multi-videostory page format": ("multi-videostory page format", False),
        "a multi-video(story page format)": ("a video", False),
        None: (None, None),
    }
    assert (
        clean_field_values(spark, "is_image_or_video", expected, "is_video") == expected
    )


def test_save_location_boilerplate_is_removed_globally_in_one_pass(spark):
    expected = {
        "Local save in /data/travel": "/data/travel",
        "x Local save in y Local save in z": "x y z",
        "Local Local save in save in ": "Local save in ",
        "local save in /a": "local save in /a",
        None: None,
    }
    assert clean_field_values(spark, "save_location", expected) == expected


def test_no_tags_placeholder_is_replaced_with_empty_string(spark):
    expected = {
        "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e": "",
        " a,b ": " a,b ",
        "": "",
        None: None,
    }
    assert clean_field_values(spark, "tag_list", expected) == expected


def test_tags_are_trimmed_lowercased_and_deduplicated(spark):
    tags_df = make_df(
        spark, [{"raw": " Ö ,ö,,a b,\tc, "}, {"raw": None}], {"raw": "string"}
    )
    assert rows(tags_df.select(array_join(parse_tags(col("raw")), "|"))) == multiset(
        "ö|a b|\tc", ""
    )


def test_missing_fields_are_reported_by_json_name(spark):
    posts_df = make_df(
        spark, [post(), post(title=None, post_index=None, tag_list="")], RAW_POST_SCHEMA
    )
    assert rows(posts_df.select(missing_fields())) == multiset("", "index,title")
