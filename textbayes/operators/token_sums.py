"""Adding up the weights of a block of documents' tokens, class by class, with Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Log weights are summed as whole numbers of 2^-20 and, for what is left, 2^-50: unlike sums of other
# doubles these do not depend on the order of rows, so classes with equal counts get equal scores.
COARSE, FINE = float(2**20), float(2**30)
# Pairs of a token and a class that are added at a time, and sums that are held at a time.
MOST_PAIRS = MOST_SUMS = 1 << 20


def token_lists(docs: pa.Table | pa.RecordBatch) -> pa.ListArray | pa.ChunkedArray:
    """The documents' tokens, which they give as a list or as ``token_lines``."""
    if "token_lines" not in docs.schema.names:
        return docs["tokens"]
    lines = docs["token_lines"]
    # A final line end adds no token.
    whole = pc.binary_slice(lines.cast(pa.binary()), 0, -1)
    return pc.split_pattern(pc.if_else(pc.ends_with(lines, "\n"), whole, lines.cast(pa.binary())).cast(pa.string()), "\n")


def without_tokens(docs: pa.Table) -> pa.Table:
    return docs.drop_columns([name for name in docs.column_names if name in ("tokens", "token_lines")])


def _pieces(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbouring entries with at most ``most`` together, but at least one."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(start, stop)
        start = stop


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def added_counts(counts: pa.Table, recipe: np.ndarray) -> pa.Table:
    """One row ``(token, classes, n)`` per token from ``(token, parts, n)``, its counts in parts of classes.

    ``recipe`` has rows (part, class, weight), sorted: a class adds up the weighted counts of its parts.
    """
    in_parts = pc.list_value_length(counts["parts"]).to_numpy().astype(np.int64)
    parts, n = (pc.list_flatten(counts[name]).to_numpy() for name in ("parts", "n"))
    part_of, class_of, weight = recipe.T
    n_classes, ends = int(class_of.max()) + 1, np.cumsum(in_parts)
    start, stop = np.searchsorted(part_of, parts, "left"), np.searchsorted(part_of, parts, "right")
    found: list[list[np.ndarray]] = [[], [], []]
    for some in _pieces(np.full(len(in_parts), n_classes), MOST_SUMS):
        own = slice(ends[some.start] - in_parts[some.start], ends[some.stop - 1])
        times = stop[own] - start[own]
        entry = np.arange(times.sum()) + np.repeat(start[own] - np.cumsum(times) + times, times)
        token = np.repeat(np.repeat(np.arange(some.stop - some.start), in_parts[some]), times)
        n_tokens = some.stop - some.start
        sums = np.bincount(token * n_classes + class_of[entry], weight[entry] * np.repeat(n[own], times), n_tokens * n_classes)
        places = np.flatnonzero(sums)
        found[0].append(np.bincount(places // n_classes, minlength=n_tokens))
        found[1].append((places % n_classes).astype(np.int32))
        found[2].append(sums[places])
    if not len(in_parts):
        return pa.table({"token": counts["token"], "classes": _lists(np.zeros(0, np.int32), in_parts), "n": _lists(np.zeros(0), in_parts)})
    sizes, classes, n = map(np.concatenate, found)
    return pa.table({"token": counts["token"], "classes": _lists(classes, sizes), "n": _lists(n, sizes)})


def _sums_of_pieces(
    docs: pa.Table, counts: pa.Table, alphas: Sequence[float], n_classes: int
) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """For some neighbouring documents at a time: which, whether they share a token with each class, and for each
    smoothing constant the sums of ln(1 + n / alpha), both document by document with ``n_classes`` places each."""
    vocabulary, in_classes = counts["token"].combine_chunks(), pc.list_value_length(counts["classes"]).to_numpy()
    classes, n = (pc.list_flatten(counts[name]).to_numpy() for name in ("classes", "n"))
    first = np.cumsum(in_classes, dtype=np.int64) - in_classes
    parts = []
    for alpha in alphas:
        weight = np.log1p(n / alpha) * COARSE
        parts += [np.floor(weight), np.floor((weight - np.floor(weight)) * FINE)]

    lists = token_lists(docs)
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    tokens = pc.index_in(pc.list_flatten(lists), value_set=vocabulary)
    tokens = pc.fill_null(tokens, -1).to_numpy()
    ends = np.cumsum(lengths)
    for some in _pieces(np.full(len(lengths), n_classes), MOST_SUMS):
        n_docs = some.stop - some.start
        own = tokens[ends[some.start] - lengths[some.start] : ends[some.stop - 1]]
        doc = np.repeat(np.arange(n_docs), lengths[some])[own >= 0]
        own = own[own >= 0]
        shared, sums = np.zeros(n_docs * n_classes, bool), np.zeros((len(parts), n_docs * n_classes))
        for piece in _pieces(in_classes[own], MOST_PAIRS):
            times = in_classes[own[piece]]
            pair = np.arange(times.sum()) + np.repeat(first[own[piece]] - np.cumsum(times) + times, times)
            place = np.repeat(doc[piece] * n_classes, times) + classes[pair]
            shared[place] = True
            for sum, part in zip(sums, parts):
                sum += np.bincount(place, part[pair], len(sum))
        yield some, shared, [sums[2 * i] / COARSE + sums[2 * i + 1] / (COARSE * FINE) for i in range(len(alphas))]


def token_sums(alphas: Sequence[float], dense: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of documents ``(..., tokens)`` and one row ``(token, classes, n)`` per distinct token: its classes
    and counts there.

    It replaces ``tokens`` by ``classes``, the classes that share a token with the document, and, for each
    smoothing constant, ``sums<i>``: theirs of ln(1 + n / alpha) over all tokens.  With ``dense``, place c of the
    lists stands for class c, up to the last one found.
    """

    def add_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        classes = pc.list_flatten(counts["classes"]).to_numpy()
        n_classes = int(classes.max()) + 1 if len(classes) else 1
        found: list[list[np.ndarray]] = [[] for _ in range(2 + len(alphas))]
        for some, shared, sums in _sums_of_pieces(docs, counts, alphas, n_classes):
            places = np.arange(len(shared)) if dense else np.flatnonzero(shared)
            found[0].append(np.bincount(places // n_classes, minlength=some.stop - some.start))
            found[1].append((places % n_classes).astype(np.int32))
            for i, sum in enumerate(sums):
                found[2 + i].append(sum[places])
        sizes, *values = map(np.concatenate, found)
        names = ["classes", *(f"sums{i}" for i in range(len(alphas)))]
        docs = without_tokens(docs)
        for name, column in zip(names, values):
            docs = docs.append_column(name, _lists(column, sizes))
        return docs

    return add_up


def best_of_models(first: np.ndarray, log_prior: np.ndarray, log_unseen: np.ndarray, decimals: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """As :func:`token_sums`, but documents get ``best``: the class of highest score in each model.

    The classes of a model are neighbours, from its ``first``, in the order that decides between scores that are
    equal up to so many ``decimals``.
    """

    def find(docs: pa.Table, counts: pa.Table) -> pa.Table:
        length, best = docs["n_doc_tokens"].to_numpy(), []
        for some, _, (sums,) in _sums_of_pieces(docs, counts, (1.0,), len(log_prior)):
            scores = log_prior + length[some, None] * log_unseen + sums.reshape(-1, len(log_prior))
            scores = np.round(scores, decimals)
            best.append(np.stack([start + own.argmax(axis=1) for start, own in zip(first, np.split(scores, first[1:], axis=1))], axis=1))
        best = np.concatenate(best).astype(np.int32)
        return without_tokens(docs).append_column("best", _lists(best.ravel(), np.full(len(best), len(first))))

    return find


def token_sums_of_parts(alphas: Sequence[float], dense: bool, recipes: dict[int, np.ndarray]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """As :func:`token_sums`, for documents with a ``model`` and rows ``(token, parts, n)``: that model's recipe adds up its classes."""
    add_up = token_sums(alphas, dense)

    def add_up_parts(docs: pa.Table, counts: pa.Table) -> pa.Table:
        return add_up(docs, added_counts(counts, recipes[docs["model"][0].as_py()]))

    return add_up_parts
