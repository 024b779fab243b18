"""Vector codes against plain Lloyd's rounds, and cover trees against exact distances."""

import numpy as np
import pytest

from timebill.llm.cover_tree import CoverTree
from timebill.llm.queries import compressed_vectors
from timebill.llm.vector_codes import books_digest, compress_vectors, with_group_error


@pytest.mark.parametrize("n, width", [(1, 2), (300, 1), (3000, 8), (40, 0)])
def test_cover_tree_finds_the_nearest_entries(n, width):
    draw = np.random.default_rng(n)
    points = draw.integers(-900, 900, (n, width))
    points[:n // 3] = points[0]  # many equal vectors
    book = draw.integers(-900, 900, (16, width))
    book[7] = book[3]
    squares = ((points[:, None] - book) ** 2).sum(axis=2)
    tree = CoverTree.unpack(CoverTree.of(points).pack())
    codes, errors = tree.codes(book)
    assert (codes == squares.argmin(axis=1)).all() and (errors == squares.min(axis=1)).all()
    sums, counts = tree.totals(book)
    assert all((sums[j] == points[codes == j].sum(axis=0)).all() and counts[j] == (codes == j).sum() for j in range(16))
    if width == 8:
        assert tree.nearest(book)[3] < n / 2  # whole subtrees were assigned


def lloyd(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every vector with every entry."""
    cut = [np.array(part) for part in np.hsplit(np.array(vectors), parts)]
    books, codes, errors = [], [], 0
    for part in cut:
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            for j in range(len(book) if turn < rounds else 0):
                if (code == j).any():
                    book[j] = part[code == j].sum(axis=0) // (code == j).sum()
        books.append(book)
        codes.append(code)
        errors = errors + squares.min(axis=1)
    return np.stack(codes, 1), errors, np.stack(books)


def test_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-500, 500, (600, 12))
    vectors[100:350] = vectors[99]
    rows = [(i, [None, 1, 2][i % 3], v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-1, 1, None), (-2, 1, [1, None]), (-3, None, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, error_group int, vec array<int>").repartition(5)
    codes, books = compress_vectors(table, parts=4, entries=16, rounds=6)
    got = with_group_error(codes, "error_group", "total").collect()
    want_codes, want_errors, want_books = lloyd(vectors, 4, 16, 6)
    assert (books == want_books).all()
    assert sorted((r.vec_id, r.codes, r.error) for r in got) == [
        (i, c.tolist(), e) for i, (c, e) in enumerate(zip(want_codes, want_errors))]
    groups = {g: sum(int(e) for (_, x, _), e in zip(rows, want_errors) if x == g) for g in (None, 1, 2)}
    assert all(r.total == groups[r.error_group] for r in got)


def test_few_vectors(spark):
    rows = spark.createDataFrame([(2, [4, 5, 6]), (1, [1]), (1, [1])], "vec_id long, vec array<long>")
    codes, books = compress_vectors(rows, parts=2)
    assert books.tolist() == [[[1, 0], [1, 0], [4, 5]], [[0, 0], [0, 0], [6, 0]]]
    assert sorted((r.vec_id, r.codes, r.error) for r in codes.collect()) == [(1, [0, 0], 0), (1, [0, 0], 0), (2, [2, 2], 0)]
    codes, books = compress_vectors(rows.limit(0))
    assert codes.count() == 0 and codes.columns == ["vec_id", "codes", "error"]


def test_query_over_stored_vectors(spark, odd_dir):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{odd_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    kept = [r for r in table if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    vectors = np.floor(np.array([r["embedding"] for r in kept], np.float64) * 4096).astype(np.int64)
    codes, errors, books = lloyd(vectors, 8, 16, 6)
    got = compressed_vectors(spark, odd_dir).collect()
    assert {r.codebooks_sha256 for r in got} == {books_digest(books)}
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted(
        (r["vec_id"], "".join(f"{x:02x}" for x in c), e) for r, c, e in zip(kept, codes, errors))
