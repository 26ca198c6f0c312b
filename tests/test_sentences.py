import numpy as np

from kestrel.plans.posts import sentences


def test_words_are_cut_into_the_longest_pieces():
    known = {piece: n for n, piece in enumerate(["a", "ab", "##c", "##cd", "##d"])}
    assert sentences.cut_word("abcd", known) == [1, 3] and sentences.cut_word("acxd", known) == [0, 2, 4]


def test_embeddings_are_means_of_piece_vectors(spark):
    # Made-up pieces and posts; one post comes twice.
    pieces = spark.createDataFrame([("go", [1.0, 0.0]), ("##od", [0.0, 1.0]), ("e", [0.0, -1.0]), ("go", [1.0, 0.0])], "piece string, vector array<double>")
    posts = spark.createDataFrame([(1, "GO good"), (1, "GO good"), (2, "é!"), (3, None), (4, "?")], "post_id long, text string")
    found = {r["post_id"]: r["embedding"] for r in sentences.sentence_embeddings(posts, pieces).collect()}
    assert np.allclose(found[1], np.array([2.0, 1.0]) / 5**0.5) and found[2] == [0.0, -1.0]
    assert found[3] == found[4] == [0.0, 0.0]


def test_every_post_is_embedded(spark, small_dir):
    found = sentences.post_sentence_embeddings(spark, small_dir).toPandas()
    assert found["post_id"].is_unique and {len(v) for v in found["embedding"]} == {64}
    lengths = np.linalg.norm(np.stack(found["embedding"]), axis=1)
    assert np.isclose(lengths, 1).mean() > 0.9
