"""Train a model on the keyed table, predict with the saved model and report its metrics.

The metrics report is saved as ``quality`` next to the model and logged at INFO level.
"""

from pyspark.sql import DataFrame, SparkSession

from postmill.models import category, downloads, followers, tag_suggestions, themes
from postmill.models.workflow import train_and_predict
from postmill.queries.workspace import Workspace


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorized or held-out post."""
    workspace = Workspace(spark, data_dir, "category-model")
    return train_and_predict(category, workspace.read("post_store"), workspace.folder)


def impute_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the follower count for each post whose count is unknown or held out."""
    workspace = Workspace(spark, data_dir, "follower-model")
    return train_and_predict(followers, workspace.read("post_store"), workspace.folder)


def predict_download_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of download failure for each held-out post."""
    workspace = Workspace(spark, data_dir, "download-model")
    return train_and_predict(downloads, workspace.read("post_store"), workspace.folder)


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each untagged or held-out post."""
    workspace = Workspace(spark, data_dir, "tag-model")
    return train_and_predict(
        tag_suggestions, workspace.read("post_store"), workspace.folder
    )


def cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts into 16 themes, saving cluster sizes and top terms as ``themes``."""
    workspace = Workspace(spark, data_dir, "theme-model")
    return themes.discover_themes(workspace.read("post_store"), workspace.folder)
