"""Hierarchical Pitman-Yor language model over words, and text scores under it.

The word before (or the start of a text) is the context. Each context is a restaurant in
which customers, the words seen there, sit at tables; every table is a customer of the
parent restaurant that all contexts share, whose base is uniform over all words. Gibbs
sweeps seat the customers anew, and the predictive probabilities are averaged over sweeps.

Every word of the training texts is a context and a dish, so the model grows with the corpus,
and no machine holds it as a whole. A sweep seats all pairs of context and word at once, given
the table counts that the last sweep left in their restaurants. A word seen once in a context
has one table there in every sweep, so only the other pairs are seated and have a row each.

Most pairs are seen once. They are counted and looked up as sorted arrays of hashes, dealt over
as many ranges of hashes as the texts need, which takes 8 bytes a pair instead of a row.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marketstar.llm.tables import Latest, broadcast_if_fits, read_documents, stored
from marketstar.llm.words import BASE, WordRun, mix, word_runs
from marketstar.session import ship_python_code

EDGE = 0  # stands for the start of a text as a context and for its end as a word
DISCOUNT, STRENGTH = 0.3, 10.0
RANGE_WORDS = 1 << 20  # words of text for each range of hashes
RUN_BYTES = 1 << 22  # of text that a task counts at once
PARTS = 2  # pairs are looked up one part after the other, so that only one is being moved
BLOCK_PARTS = 4  # likewise for texts to score


@dataclass
class Model:
    pairs: DataFrame  # context, word, p, n: chance of a word seen in a context, and the word's count; made when read
    once: DataFrame  # keys: sorted hashes of the pairs seen once
    often: DataFrame  # context, word, n, tables: the other pairs, with their tables of all sweeps that count
    words: DataFrame  # word, n, opened, above, own, spread, parent: all but the first two have one entry per sweep that counts
    tokens: int
    types: int
    all_tables: list[int]  # customers of the parent, per sweep
    new_word: list[float]  # parent's chance of a word that the training texts lack, per sweep


def _events(run: WordRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, context and word of every token of a run, the ends of texts included."""
    n = len(run.rows) - 1
    words = np.insert(run.hashes, run.rows[1:], np.uint64(EDGE))
    # What comes before the first word of a text is the end of another, which is also EDGE.
    return np.repeat(np.arange(n), np.diff(run.rows) + 1), np.roll(words, 1), words


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(BASE) + word)


def _ranges(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """Each range of hashes that sorted ``keys`` have a part in, and where that part is."""
    ends = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = [0, *np.searchsorted(keys, ends).tolist(), len(keys)]
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _joined(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), kind)


def _packed(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, most of them small: first the lowest byte of each, then the next ones."""
    planes = np.ascontiguousarray(numbers).reshape(-1).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(blob: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _count_words(batches):
    for batch in batches:
        for run in word_runs(batch.column(0), lower=True, run_bytes=RUN_BYTES):
            words, n = np.unique(_events(run)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


COUNTED = "range int, context binary, word binary, n binary"


def _count_pairs(ranges: int):
    def count(batches):
        for batch in batches:
            for run in word_runs(batch.column(0), lower=True, run_bytes=RUN_BYTES):
                _, context, word = _events(run)
                keys, first, n = np.unique(_pair_keys(context, word), return_index=True, return_counts=True)
                columns = context[first], word[first], n.astype(np.uint32)
                yield _rows(COUNTED, [(i, *(c[at].tobytes() for c in columns)) for i, at in _ranges(keys, ranges)])

    return count


def _add_pairs(least: int):
    """One row per pair counted ``least`` times or more, and one with the hashes of all others."""

    def add(table: pa.Table) -> pa.Table:
        context, word = (_joined(table.column(c), np.uint64) for c in ("context", "word"))
        keys, first, pair = np.unique(_pair_keys(context, word), return_index=True, return_inverse=True)
        n = np.bincount(pair, _joined(table.column("n"), np.uint32)).astype(np.int64)
        own = n >= least
        columns = [context[first[own]].view(np.int64), word[first[own]].view(np.int64), n[own]]
        rows = pa.table([*map(pa.array, columns), pa.nulls(int(own.sum()), pa.binary())], names=["context", "word", "n", "keys"])
        return pa.concat_tables([rows, pa.table({"keys": pa.array([keys[~own].tobytes()])})], promote_options="default")

    return add


def seat(customers: np.ndarray, base: np.ndarray, other_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Tables that the customers of each dish take when they enter its restaurant one by one.

    The chance of a new table falls as more are seated, so the next one is drawn with the
    chance of now as a bound and accepted by the ratio of the two; steps between are skipped.
    Random numbers follow from ``keys``, so the order of the rows does not matter.
    """
    tables, seated = np.ones(len(customers), np.int64), np.ones(len(customers))
    live = np.flatnonzero(customers > 1)
    keys = keys[live]
    while len(live):
        first = mix(keys + np.uint64(BASE))
        keys = mix(first + np.uint64(BASE))
        drawn = [((x >> np.uint64(11)) + 0.5) / (1 << 53) for x in (first, keys)]
        weight = (STRENGTH + DISCOUNT * (other_tables[live] + tables[live])) * base[live]
        chance = weight / (seated[live] - DISCOUNT * tables[live] + weight)
        seated[live] += np.maximum(np.ceil(np.log(drawn[0]) / np.log1p(-chance)), 1)
        opens = drawn[1] * chance * (seated[live] - 1 - DISCOUNT * tables[live] + weight) < weight
        left = seated[live] <= customers[live]
        tables[live[left & opens]] += 1
        live, keys = live[left], keys[left]
    return tables


def _seats(customers: np.ndarray, base: np.ndarray, other_tables: np.ndarray, sweep: int, *names: np.ndarray) -> np.ndarray:
    key = np.full(len(customers), sweep + 1, np.uint64)
    for name in names:
        key = mix(key * np.uint64(BASE) + name.view(np.uint64))
    return seat(customers, base, other_tables, key)


COUNTS = ["opened_by_sweep", "above_by_sweep", "own_by_sweep"]

# A room has some of the words with all pairs that end in them, and what it tells the rooms of other words.
ROOM = "room int, sender int, keys binary, tables binary, state binary, own bigint, above bigint"


def _room_rows(room: int, rooms: int, state: dict[str, np.ndarray]) -> pa.Table:
    """A room's state, and the tables that each context has in it, addressed to the context's own room."""
    packed = pickle.dumps({name: (_packed(numbers), numbers.shape) for name, numbers in state.items()})
    rows = [(room, None, None, None, packed, int(state["own"].sum()), int(state["above"].sum()))]
    contexts = state["contexts"]
    tables = np.bincount(state["context"], state["tables"], len(contexts)).astype(np.int64)
    to = contexts % rooms
    cuts = np.flatnonzero(np.diff(to, prepend=-1, append=rooms)).tolist()
    rows += [(int(to[a]), room, contexts[a:b].tobytes(), tables[a:b].tobytes(), None, None, None) for a, b in zip(cuts, cuts[1:])]
    return pa.Table.from_batches([_rows(ROOM, rows)])


def _open_rooms(rooms: int):
    def open_room(table: pa.Table) -> pa.Table:
        """Rows are words with their count, contexts with their pairs seen once, and pairs seen more often with both."""
        is_pair, is_context = (table.column(c).is_valid().to_numpy() for c in ("context", "once"))
        word, context, n, once = (table.column(c).fill_null(0).to_numpy() for c in ("word", "context", "n", "once"))
        is_word, is_context = ~is_context, is_context & ~is_pair
        order = np.argsort(word[is_word])
        words, counts = word[is_word][order], n[is_word][order]
        opened_once = counts.copy()
        opened_once[np.searchsorted(words, word[is_context])] = once[is_context]
        contexts, first, at = np.unique(context[is_pair], return_index=True, return_inverse=True)
        order = np.argsort(contexts % rooms, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pair_word, pair_n = np.searchsorted(words, word[is_pair]), n[is_pair]
        tables, own = np.ones(len(pair_n), np.int64), np.ones(len(words), np.int64)
        above_once = counts - np.bincount(pair_word, pair_n, len(words)).astype(np.int64)
        state = {"words": words, "n": counts, "above_once": above_once, "opened_once": opened_once, "own": own, "above": counts}
        state |= {"contexts": contexts[order], "contexts_once": once[is_pair][first][order], "context": place[at], "word": pair_word}
        state |= {"customers": pair_n, "tables": tables, "kept": 0 * tables, **{c: np.zeros((0, len(words)), np.int64) for c in COUNTS}}
        return _room_rows(int(words[0] % rooms), rooms, state)

    return open_room


def _add_tables(table: pa.Table) -> pa.Table:
    """Tell each room how many tables its contexts have in all rooms, and the contexts' own room as well."""
    keys, place = np.unique(_joined(table.column("keys"), np.int64), return_inverse=True)
    tables = np.bincount(place, _joined(table.column("tables"), np.int64)).astype(np.int64)
    room, senders = table.column("room")[0].as_py(), table.column("sender").to_pylist()
    cuts = np.cumsum([0, *(len(k) // 8 for k in table.column("keys").to_pylist())])
    rows = [(to, room, None, tables[place[a:b]].tobytes()) for to, a, b in zip(senders, cuts, cuts[1:])]
    return pa.Table.from_batches([_rows(TOLD, [(room, -1, keys.tobytes(), tables.tobytes()), *rows])])


TOLD = "room int, sender int, keys binary, tables binary"


def _sweep(sweep: int, rooms: int, chance: tuple[float, float, float, float], keep: tuple[bool, bool], last: bool):
    """Seat all customers of a room anew; after the last sweep, give the model's rows instead."""
    uniform, own_tables, all_tables, new = chance

    def run(room: pa.Table, told: pa.Table) -> pa.Table:
        row = room.to_pylist()[0]
        state = {name: _unpacked(numbers).reshape(shape) for name, (numbers, shape) in pickle.loads(row["state"]).items()}
        words, contexts, context, word = (state[c] for c in ("words", "contexts", "context", "word"))
        told = told.sort_by("sender")
        is_own = pc.less(told.column("sender"), 0)
        opened = state["contexts_once"] + _joined(told.filter(pc.invert(is_own)).column("tables"), np.int64)
        now = np.full(len(words), uniform)
        if sweep:
            now = (state["above"] - DISCOUNT * state["own"]) / (STRENGTH + all_tables) + new
        if keep[0]:
            own_opened, told = state["opened_once"].copy(), told.filter(is_own)
            own_opened[np.searchsorted(words, _joined(told.column("keys"), np.int64))] += _joined(told.column("tables"), np.int64)
            for name, count in zip(COUNTS, (own_opened, state["above"], state["own"])):
                state[name] = np.vstack([state[name], count])
        if last:
            return _model_rows(state)
        tables = _seats(state["customers"], now[word], opened[context] - state["tables"], sweep, contexts[context], words[word])
        above = state["above_once"] + np.bincount(word, tables, len(words)).astype(np.int64)
        own = _seats(above, np.full(len(words), uniform), own_tables - state["own"], sweep, words)
        state |= {"tables": tables, "above": above, "own": own, "kept": state["kept"] + keep[1] * tables}
        return _room_rows(row["room"], rooms, state)

    return run


MODEL = "word bigint, n bigint, opened array<bigint>, above array<bigint>, own array<bigint>, context bigint, tables bigint"


def _model_rows(state: dict[str, np.ndarray]) -> pa.Table:
    sweeps, n = state[COUNTS[0]].shape
    lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * sweeps, pa.int32()), state[c].T.ravel()) for c in COUNTS]
    words = pa.table([pa.array(state["words"]), pa.array(state["n"]), *lists], names=["word", "n", "opened", "above", "own"])
    pairs = {"word": state["words"][state["word"]], "n": state["customers"], "context": state["contexts"][state["context"]], "tables": state["kept"]}
    found = pa.concat_tables([words, pa.table(pairs)], promote_options="default")
    return found.select([field.split()[0] for field in MODEL.split(", ")])


def fit(texts: DataFrame, sweeps: int = 8, burn_in: int = 3) -> Model:
    """Learn from a table with one text column.

    Words are lower-cased in A-Z; a null text is an empty one, which has its end only. All
    texts are counted, and so is every pair of words that follow each other.
    """
    ship_python_code()
    words = stored(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    types, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    rooms = tokens // RANGE_WORDS + 1
    counted = texts.mapInArrow(_count_pairs(rooms), COUNTED).groupBy("range")
    kinds = "context bigint, word bigint, n bigint, keys binary"
    pairs = stored(counted.applyInArrow(_add_pairs(2), kinds), "pairs")
    often = pairs.where("n > 1").drop("keys")
    # Every word is followed by another or by the end, so its count is also that of its restaurant's customers.
    contexts = often.groupBy("context").agg(F.sum("n").alias("in_more")).join(words.withColumnRenamed("word", "context"), "context")
    contexts = stored(contexts.select("context", (F.col("n") - F.col("in_more")).alias("once")), "contexts")
    none = F.lit(None).cast("bigint")
    rows = words.select("word", none.alias("context"), "n", none.alias("once"))
    rows = rows.union(contexts.select("context", none, none, "once"))
    rows = rows.union(often.join(broadcast_if_fits(contexts, 48), "context").select("word", "context", "n", "once"))
    latest = Latest("seating")
    seating = latest.store(rows.groupBy(F.pmod("word", F.lit(rooms))).applyInArrow(_open_rooms(rooms), ROOM))

    uniform, own_tables, total, new, all_tables, new_word = 1 / (types + 1), types, 0, 0.0, [], []
    for sweep in range(sweeps + 1):
        told = seating.where("sender is not null").select("room", "sender", "keys", "tables").groupBy("room").applyInArrow(_add_tables, TOLD)
        run = _sweep(sweep, rooms, (uniform, own_tables, total, new), (sweep > burn_in, sweep >= burn_in), sweep == sweeps)
        met = seating.where("sender is null").groupBy("room").cogroup(told.groupBy("room"))
        if sweep == sweeps:
            break
        seating = latest.store(met.applyInArrow(run, ROOM))
        own_tables, total = seating.agg(F.coalesce(F.sum("own"), F.lit(0)), F.coalesce(F.sum("above"), F.lit(0))).first()
        new = (STRENGTH + DISCOUNT * own_tables) * uniform / (STRENGTH + total)
        if sweep >= burn_in:
            all_tables.append(total)
            new_word.append(new)
    model = latest.store(met.applyInArrow(run, MODEL))
    often = model.where("context is not null").select("context", "word", "n", "tables")
    spread = [(STRENGTH + DISCOUNT * F.col("opened")[i]) / (STRENGTH + F.col("n")) for i in range(len(new_word))]
    parent = [(F.col("above")[i] - DISCOUNT * F.col("own")[i]) / (STRENGTH + all_tables[i]) + new_word[i] for i in range(len(new_word))]
    words = model.where("context is null").drop("context", "tables").withColumns({"spread": F.array(*spread), "parent": F.array(*parent)})

    every = counted.applyInArrow(_add_pairs(1), kinds).where("n > 0").select("context", "word", F.col("n").alias("times"))
    seen = every.join(often.drop("n"), ["context", "word"], "left").join(words.select("word", "n", "parent"), "word")
    seen = seen.join(words.select(F.col("word").alias("context"), F.col("n").alias("customers"), "spread"), "context")
    p = (F.col("times") - DISCOUNT * F.coalesce(F.col("tables") / len(new_word), F.lit(1.0))) / (STRENGTH + F.col("customers")) + _mean_product(F.col("spread"), F.col("parent"), len(new_word))
    once = pairs.where("keys is not null").select("keys")
    return Model(seen.select("context", "word", p.alias("p"), "n"), once, often, words, tokens, types, all_tables, new_word)


def _mean_product(a: Column, b: Column, n: int) -> Column:
    return sum((a[i] * b[i] for i in range(n)), F.lit(0.0)) / n


def _blocks(batches):
    """Some texts a row: their distinct words, their words as numbers of these, and the other columns."""
    for batch in batches:
        text, *others = batch.columns
        for run in word_runs(text, lower=True, run_bytes=RUN_BYTES):
            words, numbers, n = np.unique(_events(run)[2], return_inverse=True, return_counts=True)
            # Frequent words get small numbers, which take fewer bytes.
            order = np.argsort(-n, kind="stable")
            number = np.empty(len(order), np.uint32)
            number[order] = np.arange(len(order))
            sizes = np.diff(run.rows) + 1
            columns = [pa.array(sizes), *(c.slice(run.first_row, len(sizes)) for c in others)]
            docs = pa.StructArray.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])
            row = [pa.array([len(numbers)]), *(pa.array([x]) for x in (words[order].tobytes(), _packed(number[numbers]))), pa.ListArray.from_arrays([0, len(docs)], docs)]
            yield pa.RecordBatch.from_arrays(row, names=["size", "words", "numbers", "docs"])


def _block_pairs(words: bytes, numbers: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, the number of each word in its texts, and the hash of each with the word before."""
    names, number = np.frombuffer(words, np.uint64), _unpacked(numbers, np.uint32)
    found = names[number]
    return names, number, _pair_keys(np.roll(found, 1), found)


LOOKED_UP = "range int, block bigint, keys binary, found binary"


def _asked(ranges: int, part: int | None):
    """What a block looks up: its words, or its pairs in one part of all hashes."""

    def asked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if part is None:
                    keys = np.sort(np.frombuffer(row["words"], np.uint64))
                else:
                    keys = _block_pairs(row["words"], row["numbers"])[2]
                    keys = np.unique(keys[keys // np.uint64((1 << 64) // PARTS) == part])
                yield _rows(LOOKED_UP, [(i, row["block"], keys[at].tobytes(), None) for i, at in _ranges(keys, ranges)])

    return asked


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that each range gets more than a few keys at once."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows or "keys" in batch.schema.names:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _known(ranges: int, part: int | None):
    """Keys of the model, with the numbers that are found under each, in the form of ``_asked``."""

    def known(batches):
        for batch in _gathered(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            if "keys" in columns:
                groups = [(np.frombuffer(k, np.uint64), None) for k in columns["keys"].to_pylist()]
            elif "context" in columns:
                keys = _pair_keys(*(columns[c].to_numpy().view(np.uint64) for c in ("context", "word")))
                groups = [(keys, np.stack([columns[c].to_numpy() for c in ("n", "tables")]))]
            else:
                lists = [columns[c].flatten().to_numpy().reshape(batch.num_rows, -1).T for c in ("opened", "above", "own")]
                groups = [(columns["word"].to_numpy().view(np.uint64), np.vstack([columns["n"].to_numpy(), *lists]))]
            for keys, found in groups:
                if part is not None:
                    own = keys // np.uint64((1 << 64) // PARTS) == part
                    keys, found = keys[own], None if found is None else found[:, own]
                if found is not None:
                    order = np.argsort(keys)
                    keys, found = keys[order], found[:, order]
                yield _rows(LOOKED_UP, [(i, None, keys[at].tobytes(), None if found is None else _packed(found[:, at])) for i, at in _ranges(keys, ranges)])

    return known


def _look_up(once: list[int]):
    """Answer each block's keys with the numbers known for them: zeros if there are none, ``once`` for keys that came without."""

    def look_up(table: pa.Table) -> pa.Table:
        known, asked = table.filter(table.column("block").is_null()), table.filter(table.column("block").is_valid())
        has_found = known.column("found").is_valid()
        alone = _joined(known.filter(pc.invert(has_found)).column("keys"), np.uint64)
        known = known.filter(has_found)
        keys = np.concatenate([_joined(known.column("keys"), np.uint64), alone])
        found = [_unpacked(x).reshape(len(once), -1) for x in known.column("found").to_pylist()]
        found = np.hstack([*found, np.repeat(np.array(once)[:, None], len(alone), axis=1), np.zeros((len(once), 1), np.int64)])
        order = np.argsort(keys)
        keys = keys[order]
        rows = []
        for i, block, names in zip(*(asked.column(c).to_pylist() for c in ("range", "block", "keys"))):
            names, at = np.frombuffer(names, np.uint64), np.full(len(names) // 8, len(keys))
            if len(keys):
                place = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
                at = np.where(keys[place] == names, order[place], at)
            rows.append((i, block, None, _packed(found[:, at])))
        return pa.Table.from_batches([_rows(LOOKED_UP, rows)])

    return look_up


def _score_blocks(tokens: int, types: int, all_tables: list[int], new_word: list[float], columns: list[str]):
    sweeps = len(new_word)

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("part", "ascending"), ("range", "ascending")])
        row = blocks.drop_columns("docs").to_pylist()[0]
        docs = blocks.column("docs").combine_chunks().flatten().flatten()
        names, word, keys = _block_pairs(row["words"], row["numbers"])
        of_words = pc.equal(answers.column("part"), PARTS)
        found = [answers.filter(own).column("found").to_pylist() for own in (pc.invert(of_words), of_words)]
        times, tables = np.hstack([_unpacked(x).reshape(2, -1) for x in found[0]])
        known = np.empty((1 + 3 * sweeps, len(names)), np.int64)
        known[:, np.argsort(names)] = np.hstack([_unpacked(x).reshape(len(known), -1) for x in found[1]])
        n, (opened, above, own) = known[0], known[1:].reshape(3, sweeps, -1)
        context = np.roll(word, 1)
        p = (times - DISCOUNT * tables / sweeps)[np.unique(keys, return_inverse=True)[1]] / (STRENGTH + n[context])
        for i in range(sweeps):
            spread = (STRENGTH + DISCOUNT * opened[i]) / (STRENGTH + n)
            parent = (above[i] - DISCOUNT * own[i]) / (STRENGTH + all_tables[i]) + new_word[i]
            p += spread[context] * parent[word] / sweeps
        starts = np.cumsum(docs[0].to_numpy()) - docs[0].to_numpy()
        base = np.log10((n + 0.1) / (tokens + 0.1 * (types + 1)))
        sums = [np.add.reduceat(x, starts) for x in ((n > 0)[word].astype(np.int64), base[word], np.log10(p))]
        result = pa.StructArray.from_arrays([docs[0], *map(pa.array, sums)], names=["n_tokens", "n_known", "base_score", "score"])
        return pa.table([*docs[1:], result], names=columns)

    return score


def score_texts(docs: DataFrame, model: Model, text: str = "text", name: str = "scored") -> DataFrame:
    """Add a struct column ``name``: log10 probabilities of each whole text, its end included.

    ``score`` is the model's, ``base_score`` that of single words smoothed by 0.1, ``n_tokens``
    counts words and the end, ``n_known`` those that occur in the training texts. Perplexity
    is ``pow(10, -score / n_tokens)``. Rows that repeat are scored each; no rows give none.
    """
    ship_python_code()
    others = [field for field in docs.schema if field.name not in (text, name)]
    inner = StructType([StructField("c0", LongType()), *(StructField(f"c{i}", f.dataType) for i, f in enumerate(others, 1))])
    kinds = StructType.fromDDL("size bigint, words binary, numbers binary").add("docs", ArrayType(inner))
    blocks = docs.select(text, *(f.name for f in others)).mapInArrow(_blocks, kinds)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    ranges = PARTS * ((model.tokens + (blocks.agg(F.sum("size")).first()[0] or 0)) // (PARTS * RANGE_WORDS) + 1)

    packed, sweeps = blocks.drop("docs"), len(model.new_word)
    pack = lambda df, part=None: df.mapInArrow(_known(ranges, part), LOOKED_UP)
    often = stored(pack(model.often), "known-pairs")
    words = stored(pack(model.words.select("word", "n", "opened", "above", "own")), "known-words")
    of_pairs = []
    for part in range(PARTS):
        rows = packed.mapInArrow(_asked(ranges, part), LOOKED_UP).union(pack(model.once, part))
        rows = rows.union(often.where(f"range div {ranges // PARTS} = {part}"))
        found = rows.groupBy("range").applyInArrow(_look_up([1, sweeps]), LOOKED_UP)
        of_pairs.append(stored(found, "pair-answers").withColumn("part", F.lit(part)))

    result = StructType(others).add(name, StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double"))
    score = _score_blocks(model.tokens, model.types, model.all_tables, model.new_word, result.names)
    scored = []
    for part in range(BLOCK_PARTS):
        own = F.pmod(F.hash("block"), F.lit(BLOCK_PARTS)) == part
        rows = packed.where(own).mapInArrow(_asked(ranges, None), LOOKED_UP).union(words)
        found = rows.groupBy("range").applyInArrow(_look_up([0] * (1 + 3 * sweeps)), LOOKED_UP).withColumn("part", F.lit(PARTS))
        for answers in of_pairs:
            found = found.union(answers.where(own))
        found = found.select("block", "range", "found", "part").groupBy("block")
        scored.append(stored(blocks.where(own).groupBy("block").cogroup(found).applyInArrow(score, result), "scores"))
    return reduce(DataFrame.union, scored)


def run_text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document under a model learned from nine tenths of them, chosen by id."""
    docs = read_documents(spark, sf_dir, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit(docs.where(~held_out).select("text"))
    scored = score_texts(docs.withColumn("held_out", held_out), model)
    return scored.select(
        "doc_id", "held_out", "scored.n_tokens", "scored.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "scored.base_score", "scored.score"
    )
