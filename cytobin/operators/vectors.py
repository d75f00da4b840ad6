"""The count matrix as sparse `pyspark.ml` vectors, which ML pipeline stages accept without densifying."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import MaxAbsScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cytobin.operators.matrix import require_integer_layers

LAYERS = ("mc", "cov")

_KEY_COLUMNS = ("cell_index", "cell_id")


def to_vectors(sparse_rows: DataFrame, num_features: int) -> DataFrame:
    """Convert `mc` and `cov` to sparse vectors of length `num_features`, keyed by `cell_index` and `cell_id`.

    Both vectors store only covered regions, so an unmethylated region is an explicit zero in `mc` and an
    uncovered one is absent. Counts are exact up to 2^53.
    """
    require_integer_layers(sparse_rows)
    # SQL can build the struct underlying VectorUDT, but the type itself must be declared through a schema.
    common_fields = (
        f"0Y AS type, {num_features} AS size, CAST(indices AS array<int>) AS indices"
    )
    layer_exprs = (
        f"struct({common_fields}, CAST({name} AS array<double>) AS values) AS {name}"
        for name in LAYERS
    )
    schema = StructType(
        [
            *sparse_rows.select(*_KEY_COLUMNS).schema,
            *(StructField(name, VectorUDT()) for name in LAYERS),
        ]
    )
    return sparse_rows.selectExpr(*_KEY_COLUMNS, *layer_exprs).mapInArrow(
        lambda batches: batches, schema
    )


def densify_vectors(vectors: DataFrame) -> DataFrame:
    """Convert both layers to zero-filled integer arrays."""
    return vectors.select(
        *_KEY_COLUMNS,
        *(
            vector_to_array(F.col(name)).cast("array<bigint>").alias(name)
            for name in LAYERS
        ),
    )


def scale_vectors(vectors: DataFrame) -> DataFrame:
    """Add `scaled_mc` and `scaled_cov`: each count divided by its region's maximum, or 0 if the maximum is 0.

    A few regions have a thousand times the coverage of the rest and would otherwise dominate distance metrics.
    Scaling preserves sparsity.
    """
    size_row = vectors.select(F.unwrap_udt("cov")["size"]).first()
    if size_row is None or not size_row[0]:
        return vectors.withColumns({f"scaled_{name}": F.col(name) for name in LAYERS})
    scalers = [
        MaxAbsScaler(inputCol=name, outputCol=f"scaled_{name}") for name in LAYERS
    ]
    return Pipeline(stages=scalers).fit(vectors).transform(vectors)


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode all sparse vector columns into one row per cell and covered `feature_index`."""
    vector_columns = [
        field.name for field in vectors.schema if isinstance(field.dataType, VectorUDT)
    ]
    indices = (
        F.unwrap_udt("cov")["indices"].cast("array<bigint>").alias("feature_index")
    )
    values = (F.unwrap_udt(name)["values"].alias(name) for name in vector_columns)
    return vectors.select(*_KEY_COLUMNS, indices, *values).select(
        *_KEY_COLUMNS, F.inline(F.arrays_zip("feature_index", *vector_columns))
    )
