"""Latent semantic embeddings of posts, and their comparison with TF-IDF search."""

import numpy as np

from kestrel.plans.posts import lsa, search


def test_comparison_lists_both_methods(spark, small_dir):
    found = lsa.post_retrieval_comparison(spark, small_dir).toPandas()
    items = found["item_id"].nunique()
    assert found.groupby("method").size().to_dict() == {"embedding": 5 * items, "tfidf": 5 * items}
    means = found.groupby("method")["similarity"].mean()
    assert np.allclose(found["method_mean_similarity"], found["method"].map(means))
    tfidf = search.post_tfidf_search(spark, small_dir).toPandas()
    same = found[found["method"] == "tfidf"].merge(tfidf, on=["item_id", "rank", "post_id"])
    assert len(same) == len(tfidf) and np.allclose(same["similarity_x"], same["similarity_y"])
    assert (found["similarity"] >= 0).all()
