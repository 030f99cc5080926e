import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from lotwise.operators.naive_bayes import fit_sparse_bayes


def test_chooses_the_classes_of_the_dense_model(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(3000):
        kind = int(rng.integers(40))
        # The last index of each column is a missing value.
        rows.append((float(kind), float(rng.random()), float((kind + rng.integers(3)) % 31), float(rng.integers(5))))
    df = spark.createDataFrame(rows, "kind double, x double, a double, b double")

    def vector(x, a, b):
        return Vectors.sparse(35, [(0, x), *([(1 + int(a), 1.0)] if a < 30 else []), *([(31 + int(b), 1.0)] if b < 4 else [])])

    dense = spark.createDataFrame([(kind, vector(x, a, b)) for kind, x, a, b in rows], ["kind", "features"])
    expected = NaiveBayes(labelCol="kind").fit(dense).transform(dense).select("kind", "prediction")
    model = fit_sparse_bayes(df, "kind", 40, ["x"], ["a", "b"], [30, 4])
    assert len(model.logs) < 34 * 40 / 3
    assert sorted(model.predict(df).collect()) == sorted(expected.collect())
