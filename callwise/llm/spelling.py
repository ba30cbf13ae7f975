"""Groups the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Such pairs are what the composition of three automata accepts: the vocabulary's acceptor, a
transducer that makes exactly one edit, and the acceptor again.

The edit leaves at least half of a word as it was, before or after it. So the vocabulary is
dealt by half words, once from the front and once from the back, and each half is the initial
state of a machine of its own. Work and memory of a task are bounded by the words dealt to it,
however large the vocabulary, and no pair of near words is parted.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.stored import stored
from callwise.llm.tiles import in_tiles

#: Letters of words: the Latin alphabet and its accented letters up to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words composed in one task at about a kilobyte each, and the most that one half word brings there.
TASK_WORDS = 30_000


def _ascii_lower(word: Column) -> Column:
    """``word`` with A-Z in lower case; other letters stay."""
    changed = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(word == F.lower(word), word).otherwise(changed)


def words_of(docs: DataFrame, least_length: int) -> DataFrame:
    """(doc_id, word): every run of at least ``least_length`` letters in text, repeats included.

    A-Z become lower case. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", _ascii_lower(F.col("word")))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items repeated ``counts`` times: each copy's item, and its number among the item's copies."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


class Acceptor:
    """The smallest automaton that accepts sorted distinct words, with an initial state for each group.

    It is made from the words' prefix tree, whose nodes are numbered by depth and then in word
    order, so a node's children are consecutive. Nodes that the same endings follow share one state.
    A word's number is the sum of its arcs' ``skip``, counted from the first word of its group.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray):
        """Word i has letters[starts[i] : starts[i] + lengths[i]]; ``group`` numbers the groups from 0 in word order."""
        words, self.roots = np.arange(len(group)), int(group[-1]) + 1
        first, below = [np.searchsorted(group, np.arange(self.roots))], [np.bincount(group)]
        node, nodes, depth = group.astype(np.int64), self.roots, 0
        parents, labels, ends = [], [], []
        while len(words):
            over = lengths[words] == depth
            ends.append(node[words[over]])
            words = words[~over]
            label, parent = letters[starts[words] + depth], node[words]
            new = np.ones(len(words), bool)
            new[1:] = (label[1:] != label[:-1]) | (parent[1:] != parent[:-1])
            node[words] = nodes + np.cumsum(new) - 1
            at = np.flatnonzero(new)
            parents.append(parent[at])
            labels.append(label[at])
            first.append(words[at])
            below.append(np.diff(at, append=len(words)))
            nodes, depth = nodes + len(at), depth + 1
        self.first = np.concatenate(first)
        self.parent = np.concatenate(parents)
        alphabet, self.label = np.unique(np.concatenate(labels), return_inverse=True)
        self.final = np.zeros(nodes, bool)
        self.final[np.concatenate(ends)] = True
        self.child = self.roots + np.searchsorted(self.parent, np.arange(nodes + 1))
        self._minimise(len(alphabet), np.concatenate(below))

    def _minimise(self, alphabet: int, below: np.ndarray) -> None:
        child, final, labels = self.child.tolist(), self.final.tolist(), self.label.tolist()
        state, known, model = [0] * len(final), {}, []
        for node in range(len(final) - 1, -1, -1):
            a, b = child[node], child[node + 1]
            endings = (final[node], *labels[a - self.roots : b - self.roots], *state[a:b])
            state[node] = known.setdefault(endings, len(known))
            if len(known) > len(model):
                model.append(node)
        self.state, model = np.array(state), np.array(model, np.int64)
        self.accepts, self.size = self.final[model], below[model]
        self.arcs = self.child[model + 1] - self.child[model]
        self.first_arc = np.cumsum(self.arcs) - self.arcs
        source, nth = _spread(self.arcs)
        child = self.child[model][source] + nth
        self.arc_label, self.target = self.label[child - self.roots], self.state[child]
        self.skip = self.first[child] - self.first[model][source]
        self.alphabet = max(alphabet, 1)
        self.arc_key = source * self.alphabet + self.arc_label

    def _follow(self, state: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arc with ``label`` out of each state, and whether there is one."""
        key = state * self.alphabet + label
        arc = np.minimum(np.searchsorted(self.arc_key, key), len(self.arc_key) - 1)
        return arc, self.arc_key[arc] == key

    def _edited(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The composition right after its edit: (state, state, word, word) to go on from, and finished pairs.

        Up to the edit both words take the same path, which a node of the prefix tree stands for.
        """
        node = np.arange(self.roots, len(self.state))
        left, nth = _spread(self.child[self.parent + 1] - 1 - node)  # replaced: each two children of a node
        left, right = node[left], node[left] + 1 + nth
        replaced = [self.state[left], self.state[right], self.first[left], self.first[right]]
        # One word has a letter more. Of a run of equal letters it is the last, so that no pair is found twice.
        whole = self.final[node] & self.final[self.parent]
        longer, nth = _spread(self.child[node + 1] - self.child[node])
        after, extra, parent = self.child[node][longer] + nth, self.label[longer], self.parent[longer]
        label = self.label[after - self.roots]
        arc, found = self._follow(self.state[parent], label)
        found &= label != extra
        arc, after, parent = arc[found], after[found], parent[found]
        inserted = [self.state[after], self.target[arc], self.first[after], self.first[parent] + self.skip[arc]]
        return ([np.concatenate(c) for c in zip(replaced, inserted)],
                [self.first[node[whole]], self.first[self.parent[whole]]])

    def one_edit_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of every two words of a group that are one edit apart, each pair once."""
        (p, q, x, y), finished = self._edited()
        pairs = [finished]
        while len(p):
            same = p == q  # all endings are shared
            item, nth = _spread(self.size[p[same]])
            pairs.append([x[same][item] + nth, y[same][item] + nth])
            p, q, x, y = (c[~same] for c in (p, q, x, y))
            both = self.accepts[p] & self.accepts[q]
            pairs.append([x[both], y[both]])
            fewer = self.arcs[p] <= self.arcs[q]
            p, q, x, y = np.where(fewer, p, q), np.where(fewer, q, p), np.where(fewer, x, y), np.where(fewer, y, x)
            item, nth = _spread(self.arcs[p])
            arc = self.first_arc[p][item] + nth
            other, found = self._follow(q[item], self.arc_label[arc])
            item, arc, other = item[found], arc[found], other[found]
            p, q, x, y = self.target[arc], self.target[other], x[item] + self.skip[arc], y[item] + self.skip[other]
        return tuple(np.concatenate(c) for c in zip(*pairs))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the half words that a near word shares with it.

    Of two near words the longer has L letters, and they share the first or the last
    (L - 1) // 2 or more. ``half`` is that number, ``spelled`` the word read from the shared end.
    """
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor((length - 1) / 2).cast("int"), F.floor(length / 2).cast("int")))
    rows = words.select("word", "n", F.explode(halves).alias("half")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    rows = rows.withColumn("spelled", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    return rows.withColumn("shared", F.concat_ws(" ", "back", "half", F.expr("left(spelled, half)")))


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of a task with near words there: how many, and the most frequent one."""
    table = table.sort_by([(c, "ascending") for c in ("shared", "low", "high", "spelled")]).combine_chunks()
    column = {c: table.column(c).to_numpy() for c in ("n", "half", "back", "chunk", "low", "high")}
    shared = pc.dictionary_encode(table.column("shared").combine_chunks()).indices.to_numpy()
    new = np.ones(len(shared), bool)
    new[1:] = (shared[1:] != shared[:-1]) | (column["low"][1:] != column["low"][:-1]) | (column["high"][1:] != column["high"][:-1])
    lengths = pc.utf8_length(table.column("spelled")).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(table.column("spelled").to_pylist()).encode("utf-32-le"), np.uint32)
    starts, half = np.cumsum(lengths) - lengths, column["half"]
    x, y = Acceptor(letters, starts + half, lengths - half, np.cumsum(new) - 1).one_edit_pairs()

    # Each pair counts in one place: under the half that fits its longer word, from the front if
    # it shares the front half too, and in the tile of its two chunks.
    keep = (np.maximum(lengths[x], lengths[y]) - 1) // 2 == half[x]
    keep &= (column["chunk"][x] != column["chunk"][y]) | (column["low"][x] == column["high"][x])
    front = pc.dictionary_encode(table.column("front").combine_chunks()).indices.to_numpy()
    keep &= ~column["back"][x] | (front[x] != front[y])
    x, y = np.concatenate([x[keep], y[keep]]), np.concatenate([y[keep], x[keep]])

    rank = pc.rank(table.column("word"), tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((rank[y], -column["n"][y], x))
    word, at, near = np.unique(x[order], return_index=True, return_counts=True)
    best = y[order][at]
    return pa.table({"word": table.column("word").take(word), "n": column["n"][word], "n_near": near.astype(np.int64),
                     "near_n": column["n"][best], "near": table.column("word").take(best)})


def _with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``, the end of each word's chain of forms.

    Every round doubles the distance covered. A form is more frequent than its word by a fixed
    factor, so chains are short.
    """
    steps = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(steps.join(onward, "root", "left"), "forms")
        if moved.where("further IS NOT NULL").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """Every distinct word with its near words and the form that it is taken to be a variant of.

    ``words`` has a row with column word for each occurrence; other columns are ignored. Null
    words, those shorter than ``least_length`` and those seen fewer than ``least_count`` times are left out.
    Returns (word, form, root, n, n_near, form_n): the word's occurrences, how many words are
    near it, and the most frequent of these (ties: the smallest) as its ``form`` if that
    has at least ``factor`` times as many occurrences, else null. ``root`` is where following the
    forms ends, the word itself if it has none.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "words")
    rows = in_tiles(_halves(counted), "shared", "word", TASK_WORDS)
    tasks = max(1, -(-3 * counted.count() // TASK_WORDS))
    rows = rows.select(
        "word", "n", "half", "back", "spelled", "shared", "chunk", F.col("tile.low").alias("low"), F.col("tile.high").alias("high"),
        F.when(F.col("back"), F.expr("left(word, half)")).otherwise("").alias("front"),
        F.pmod(F.xxhash64("shared", "tile"), F.lit(tasks)).alias("task"))
    found = rows.groupBy("task").applyInArrow(_near_words, "word string, n long, n_near long, near_n long, near string")
    none = counted.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("near_n"),
                          F.lit(None).cast("string").alias("near"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    near = found.unionByName(none).groupBy("word").agg(
        F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best["near"].alias("near"), (-best["less"]).alias("near_n"))
    is_form = F.col("near_n") >= factor * F.col("n")
    forms = stored(near.select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"),
                               F.when(is_form, F.col("near_n")).alias("form_n")), "variants")
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
