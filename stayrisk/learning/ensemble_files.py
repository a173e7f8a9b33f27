"""Node schema and metadata files for Spark ML's tree ensemble persistence format."""

import json
from collections.abc import Mapping, Sequence

from stayrisk.runtime import create_small_dataframe
from stayrisk.sources.folders import Folder

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def write_metadata(
    folder: Folder,
    class_names: tuple[str, str],
    weights: Sequence[float],
    n_features: int,
    shared_params: Mapping,
    ensemble_params: Mapping,
) -> None:
    """Write ensemble and per-tree metadata. ``shared_params`` apply to both, ``ensemble_params`` only to the ensemble."""

    def build_metadata_json(
        class_name: str, params: Mapping, **extra_fields: int
    ) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": class_name.split(".")[-1],
                "timestamp": 0,
                "sparkVersion": folder.spark.version,
                "defaultParamMap": {},
                "paramMap": params,
                "numFeatures": n_features,
                "numClasses": 2,
                **extra_fields,
            }
        )

    tree_rows = [
        (tree_id, build_metadata_json(class_names[1], shared_params), weight)
        for tree_id, weight in enumerate(weights)
    ]
    trees_df = create_small_dataframe(
        folder.spark, tree_rows, "treeID int, metadata string, weights double"
    )
    folder.write_table("treesMetadata", trees_df.coalesce(1))
    ensemble_json = build_metadata_json(
        class_names[0], {**shared_params, **ensemble_params}, numTrees=len(weights)
    )
    create_small_dataframe(folder.spark, [(ensemble_json,)], "value string").write.text(
        (folder / "metadata").path
    )
