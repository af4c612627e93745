"""The text and vector operators against plain Python over small rows, odd ones included."""

import collections
import hashlib
import os
import re
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, n_lines string, node string, id string, body string, kind string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up_texts():
    """Invented prose: long passages shared by several texts, repeated lines, blanks, nulls and periodic bytes."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéñ"), rng.integers(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words, n))
    shared, line = prose(60), "This Line stands in many texts. "
    texts = [None, "", " \n\t\n", "short", line, line.upper(), "ab" * 200, "ab" * 160 + "c", "a" * 99, "a" * 100, "a" * 101]
    for i in range(40):
        texts.append(prose(int(rng.integers(3, 90))) + ("\n" + line if i % 3 else "\n") + (shared if i % 4 == 0 else "") + prose(5))
    texts += [texts[20], texts[20], texts[21] + " more", prose(30_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "x", "x", "x", "x", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without id, rows repeated whole and different texts under one id."""
    rows = [(None, "no id at all", *"abcdef"), (None, None, *"abcdef"), (1, "twice " * 30, *"abcdef"), (1, "twice " * 30, *"abcdef")]
    return spark.createDataFrame([*rows, (1, "another text", *"abcdef"), (2, None, *[None] * 6)], SCHEMA)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_lines_of_earlier_documents_go(docs):
    from pitwall.llm.line_dedup import drop_repeated_lines

    got, owner = rows_of(drop_repeated_lines(docs)), {}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for i, text in enumerate(made_up_texts()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner.setdefault(key(x), i) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_runs_are_compacted_and_hold_each_key_once(spark, tmp_path):
    from pitwall.llm.line_dedup import LineRuns

    runs = LineRuns(spark, str(tmp_path / "runs"), fan_in=2)
    for batch in range(4):
        runs.add(spark.createDataFrame([(k, k, 10 * batch + k) for k in range(batch + 3)], "high long, low long, id long"))
    assert sum(map(len, runs.levels)) == 1
    assert {(r.high, r.owner) for r in runs.read().collect()} == {(0, 0), (1, 1), (2, 2), (3, 13), (4, 24), (5, 35)}


def test_lines_of_earlier_deliveries_go(docs, odd, tmp_path):
    from pitwall.llm.line_dedup import drop_repeated_lines

    whole, store = rows_of(drop_repeated_lines(docs)), str(tmp_path / "runs")
    no_id = odd.where("doc_id IS NULL")
    deliveries = [docs.where("doc_id < 20"), docs.where("doc_id BETWEEN 20 AND 35").unionByName(no_id), docs.where("doc_id > 35")]
    got = {}
    for delivery in [*deliveries[:2], *deliveries[1:]]:  # the second arrives twice, as after a stopped job
        got |= rows_of(drop_repeated_lines(delivery, store=store))
    assert {i: (r.text, r.n_dropped) for i, r in got.items() if i is not None} == {i: (r.text, r.n_dropped) for i, r in whole.items()}


def test_long_repeats_go(docs):
    from pitwall.llm.repeats import remove_repeats

    got, seen = rows_of(remove_repeats(docs)), set()
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), gone.sum(), runs, kept), i


def test_simhash_groups_match_all_pairs(docs):
    import xxhash

    from pitwall.llm.simhash import simhash_groups

    prints = []
    for text in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in group:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = rows_of(simhash_groups(docs))
    assert [got[i].fingerprint % (1 << 64) for i in range(len(prints))] == prints
    assert [got[i].component_id for i in range(len(prints))] == group


def test_different_texts_under_one_id_stay(spark):
    from corpus_pipeline import keep_one_of_each_group

    one, two, three = (" ".join(f"{name}{i}" for i in range(80)) for name in ("lap", "tire", "fuel"))
    rows = [(7, one), (7, two), (7, two), (3, one), (9, three), (9, three.upper()), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = collections.Counter((r.doc_id, r.text.lower()) for r in keep_one_of_each_group(spark, docs, "").collect())
    assert got == {(3, one): 1, (7, two): 1, (9, three): 1, (None, three): 2}


def test_every_near_fingerprint_is_linked(spark):
    from pitwall.llm.components import connected_components
    from pitwall.llm.simhash import _links, _reached

    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n, replace=False).astype(np.uint64)) for n in rng.integers(1, 7, 40)]
    prints = np.unique(np.r_[base, base ^ np.array(flips), base[0] ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    reach = np.linalg.matrix_power(near.astype(float), 12) > 0
    nodes = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, node long")
    found = {r.node: r.component for r in connected_components(_links(nodes, 4)).collect()}
    expected = reach.argmax(axis=1).tolist()
    assert [found.get(i, i) for i in range(len(prints))] == expected
    assert _reached(prints, 4).tolist() == expected


def test_links_of_hubs_stay_spread(spark):
    from pitwall.llm.components import _large_star, connected_components

    star = spark.range(1, 20_001, numPartitions=8).select(F.lit(30_000).cast("long").alias("a"), F.col("id").alias("b"))
    path = spark.createDataFrame([(40_000, 40_001), (40_001, 40_002), (20_000, 50_000)], "a long, b long")
    found = connected_components(star.unionByName(path))
    sizes = {r.component: r["count"] for r in found.groupBy("component").count().collect()}
    assert sizes == {1: 20_002, 40_000: 3}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only hubs are sent out then
    try:
        plan = _large_star(star)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_components_of_a_long_path(spark):
    from pitwall.llm.components import connected_components

    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages_are_found_and_cut(spark, docs, block_bytes):
    from pitwall.llm.decontaminate import find_passages

    texts, word = made_up_texts(), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(7, " ".join(texts[12].split()[3:20])), (8, texts[15][:150].upper()), (9, "short"), (10, None), (11, "?!"), (None, "a b")]
    got = rows_of(find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(item)
    for i, text in enumerate(texts):
        words = word.findall((text or "").translate(LOWER))
        hit, held = np.zeros(len(words), bool), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit[at : at + len(window)], held = True, held | owners
        leak = got[i].leak
        assert (leak.n_words, leak.n_hit, leak.items) == (len(words), hit.sum(), sorted(str(h) for h in held - {None}))
        assert (leak.rest is None) == (not hit.any())
        if hit.any():
            assert word.findall(leak.rest.translate(LOWER)) == [w for w, h in zip(words, hit) if not h]


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    from pitwall.llm.packing import pack_documents

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encode, whole = Tokenizer.from_file(path), collections.defaultdict(dict)
    rows = pack_documents(docs, path, capacity=256, block_tokens=4000).collect()
    filled = collections.defaultdict(dict)
    for r in rows:
        whole[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        filled[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(made_up_texts()):
        assert np.concatenate([p for _, p in sorted(whole[i].items())]).tolist() == encode.encode(text or "", add_special_tokens=False).ids + [2]
    for pieces in filled.values():
        assert sorted(pieces) == np.cumsum([0, *[n for _, n in sorted(pieces.items())]])[:-1].tolist() and sum(pieces.values()) <= 256


@pytest.mark.parametrize("cut", [True, False])
def test_sequences_are_nearly_equal_and_within_capacity(cut):
    from pitwall.llm.packing import windows

    lengths = np.random.default_rng(2).integers(1, 900, 400).tolist() + [5000, 1024, 1]
    packed = windows(lengths, 1024, cut)
    sums = [sum(n for _, _, n in s) for s in packed]
    assert sum(sums) == sum(lengths) and max(sums) <= 1024
    assert len(packed) <= -(-sum(lengths) // 1024) * (1 if cut else 1.05) + 1
    if not cut:
        assert all(n == lengths[d] or lengths[d] > 1024 for s in packed for d, _, n in s)


def test_only_documents_longer_than_a_sequence_are_cut(spark):
    from pitwall.llm.queries import packed_sequences

    packed = packed_sequences(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))
    pieces = packed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("doc_tokens").alias("size"))
    assert pieces.where(F.col("n") != F.ceil(F.col("size") / 4096)).count() == 0


def test_nearest_vectors_are_found(spark):
    from pitwall.llm.neighbours import nearest_vectors

    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 20)).astype(np.float32)
    points[300:600] = points[3]  # a third of all rows are copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1000, None), (1001, [0.0] * 20), (1002, [float("nan")] * 20), (1003, [1.0] * 3), (None, [1.0] * 20), (5, points[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got, hits = nearest_vectors(table, table.where("vec_id % 50 = 0"), part_rows=100).toPandas(), 0
    for query in range(0, 900, 50):
        far = np.sqrt(((points.astype(float) - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        mine = got[got.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(far[mine.vec_id], mine.score, rtol=1e-12)
        hits += len({*mine.vec_id} & {*np.lexsort((np.arange(900), far))[:10].tolist()})
    assert hits >= 0.9 * 10 * 18
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_queries_among_small_lists_get_all_their_neighbours(spark):
    from pitwall.llm.neighbours import nearest_vectors

    random = np.random.default_rng(5)
    lone = np.repeat(random.normal(size=(20, 8)) * 100, 3, axis=0) + random.normal(size=(60, 8))
    points = np.concatenate([np.ones((1940, 8)), lone])
    vectors = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id >= 1930")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {i: 10 for i in range(1930, 2000)}


def test_pseudonyms_keep_form_and_link_equal_values(spark):
    from pitwall.llm.pseudonyms import permuted_number, pseudonymize

    # invented personal values; the last line's fail their checks
    texts = [
        "card 4111 1111 1111 1111, born 1987-02-28; call +1 (212) 555-0147 or write to Ann.lee7@mail.example.com from 10.0.0.255.",
        "again 4111 1111 1111 1111!", None, "",
        "no 4111 1111 1111 1112, 1987-02-30, 300.1.1.1, 1.2.3.4.5",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = rows_of(pseudonymize(docs, "k"))
    first = got[0].text
    assert got[0].pseudonyms == {"card": 1, "date": 1, "phone": 1, "email": 1, "address": 1} and got[0].found == "x"
    for value in ("4111 1111 1111 1111", "1987-02-28", "212", "Ann.lee7", "10.0.0.255"):
        assert value not in first
    shape = r"card (\d{4} \d{4} \d{4} \d{4}), born \d{4}-\d\d-\d\d; call \+1 \(\d{3}\) \d{3}-\d{4} or write to [A-Z][a-z]{2}\.[a-z]{3}\d@mail.example.com from [\d.]+\."
    card = re.fullmatch(shape, first)[1]
    assert card in got[1].text
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]
    moved = spark.range(17 * 43).select(permuted_number(F.col("id"), (17, 43), F.lit("k"), "t").alias("n"))
    assert sorted(r.n for r in moved.collect()) == list(range(17 * 43))


def plain_card(digits, key):
    """The pseudonym of a card number, worked out in plain Python."""
    code = lambda n, x: hashlib.sha256(f"{key}|card|{n}|{x}".encode()).hexdigest()
    a, b = digits[:-1][: (len(digits) - 1) // 2], digits[:-1][(len(digits) - 1) // 2 :]
    for n in range(1, 7):
        code_b = code(n, b)
        a, b = b, "".join(str((int(c) + int(code_b[i % 31 * 2 : i % 31 * 2 + 4], 16)) % 10) for i, c in enumerate(a))
    total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate((a + b + "0")[::-1]))
    return a + b + str(-total % 10)


def test_values_are_linked_however_they_are_written(spark):
    from pitwall.llm.pseudonyms import pseudonymize

    # invented personal values, each written in several ways
    ways = {
        "card": ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        "phone": ["+1 (212) 555-0147", "+1 212.555.0147", "+12125550147", "+1-212-555-0147"],
        "email": ["Ann.Lee@x.org", "ann.lee@x.org", "ANN.LEE@X.ORG"],
        "social": ["123-45-6789"],
    }
    texts = [(kind, f"see {text}, twice {text}") for kind, each in ways.items() for text in each]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    changed = pseudonymize(docs, "k3y-of-this-test")
    assert "k3y-of-this-test" not in changed._jdf.queryExecution().toString()
    got, bare = rows_of(changed), collections.defaultdict(set)
    assert "k3y-of-this-test" not in changed._jdf.queryExecution().toString()
    for i, (kind, text) in enumerate(texts):
        assert got[i].pseudonyms == {kind: 2} and re.sub("[0-9A-Za-z]", "x", got[i].text) == re.sub("[0-9A-Za-z]", "x", text)
        value = got[i].text.removeprefix("see ").split(", twice ")[1]
        bare[kind].add(value.lower() if kind == "email" else re.sub("[^0-9]", "", value))
    assert all(len(values) == 1 for values in bare.values())
    assert bare["card"] == {plain_card("4111111111111111", "k3y-of-this-test")}
    assert not {"12125550147", "ann.lee@x.org", "123456789"} & set().union(*bare.values())


def test_numbers_beside_each_other_are_all_replaced(spark):
    from pitwall.llm.pseudonyms import pseudonymize

    card = "4111 1111 1111 1111"
    # invented personal values, each beside other digits
    texts = {
        card: {"card": 1},
        f"{card} 123": {"card": 1},
        f"{card} 12/27": {"card": 1},
        f"2024 {card}": {"card": 1},
        f"123 {card}": {"card": 1},
        f"{card} 5500-0000-0000-0004 10.0.0.255": {"card": 2, "address": 1},
        f"{card} 555.123.4567": {"card": 1, "phone": 1},
        "90210 555-123-4567": {"phone": 1},
        "48213 2024-05-17": {"date": 1},
        "41111111 11111111": {"card": 1},
        "1234 5678 9012 3456 7890 1234": {},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(pseudonymize(docs, "k"))
    assert {text: got[i].pseudonyms for i, text in enumerate(texts)} == texts
    for i, text in enumerate(texts):
        assert card not in text or got[0].text in got[i].text
    assert got[7].text.startswith("90210 ") and "555-123-4567" not in got[7].text
    assert got[8].text.startswith("48213 ") and "2024-05-17" not in got[8].text


def test_secrets_are_placed_and_told_apart_by_owner(spark):
    from pitwall.llm.secrets import KINDS, find_secrets

    # invented credentials
    hexed, issued = "0123456789abcdef" * 2, "ghp_" + "Zz9" * 8
    texts = [f"é token = '{hexed}' and {hexed}f", "AKIA" + "X9" * 6 + " password:short", None, f"my {issued}", *[f"see {hexed}"] * 4]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    got = rows_of(find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    names = list(KINDS)
    spans = {i: [(names[s.kind], s.start, s.end, s.live) for s in r.secrets] for i, r in got.items()}
    assert spans[0] == [("assign", 2, 43, False), ("hex", 11, 43, False), ("hex", 49, 82, True)]
    assert spans[1] == [("access", 0, 16, True)] and spans[2] == []
    assert spans[3] == [("issued", 3, 31, True)]


def test_secret_spread_matches_plain_counts(spark):
    from pitwall.llm.secrets import KINDS, find_secrets

    rng = np.random.default_rng(11)
    # invented credentials, some copied widely, some within one source only
    values = ["AKIA" + "".join(rng.choice(list("ABC123"), 14)) for _ in range(12)] + ["%032x" % int(rng.integers(1, 2**62)) for _ in range(12)]
    texts = [" and ".join([*rng.choice(values[2:], rng.integers(0, 3)), *([values[0]] if i % 3 == 0 else []), *([values[1]] if i < 12 else [])]) for i in range(90)]
    texts += [None, "", "long " * 50_000 + values[5]]
    rows = [(i, t, "one" if i < 12 else f"s{i % 7}") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows * 2, "doc_id long, text string, source string").repartition(5)
    found = {i: [(m.start(), k, m.end(), m[0]) for k in (1, 2) for m in re.finditer(list(KINDS.values())[k][0], t or "")] for i, t, _ in rows}
    owners, places = collections.defaultdict(set), collections.defaultdict(set)
    for i, _, source in rows:
        for *_, value in found[i]:
            owners[value].add(source)
            places[value].add(i)
    got = find_secrets(table).collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        want = sorted((a, k, b, len(owners[v]), len(owners[v]) <= 3 and len(places[v]) <= 10, len(places[v])) for a, k, b, v in found[r.doc_id])
        assert [tuple(s) for s in r.secrets] == want
    assert len(owners[values[1]]) <= 3 < 10 < len(places[values[1]])  # copied within one source: not live


def test_token_counts_match_the_best_split(docs):
    from tokenizers import Tokenizer, models

    from pitwall.llm.token_counts import count_tokens, estimate_pieces, read_pieces

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    pieces = estimate_pieces(docs, read_pieces(path))
    model = Tokenizer(models.Unigram([("<unk>", -100.0), *pieces.items()], 0, False))
    got, own = rows_of(count_tokens(docs, path, pieces)), rows_of(count_tokens(docs, path))
    assert got == own
    for i, text in enumerate(made_up_texts()):
        words = (text or "").split()
        assert (got[i].n_words, got[i].n_tokens) == (len(words), sum(len(model.encode(w).ids) for w in words))


def test_piece_probabilities_follow_the_texts(spark):
    from pitwall.llm.token_counts import count_tokens_by, estimate_pieces

    texts = [("a", "abab abab\u3000ab"), ("a", None), (None, "ab b ✂"), (None, "ab b ✂"), ("A", " \n")]
    docs = spark.createDataFrame(texts, "source string, text string")
    pieces = estimate_pieces(docs, {"a": -1.0, "b": -1.0, "ab": -1.5, "abab": -9.0})
    counts = {"a": 0, "b": 2, "ab": 7, "abab": 0}
    assert {p: round(np.exp(x) * (9 + 0.4), 6) for p, x in pieces.items()} == {p: n + 0.1 for p, n in counts.items()}
    got = {r.source: tuple(r)[1:] for r in count_tokens_by(docs, ["source"], os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    assert got[None][:3] == (2, 6, 16) and got["A"] == (1, 0, 2, 0) and got["a"][:3] == (2, 3, 14)
    assert all(words <= tokens <= size for _, words, size, tokens in got.values())


def test_long_words_are_forgotten_in_time():
    from pitwall.llm.packing import MOST_BYTES, WordEncoder

    encoder = WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    encoder.words.most_bytes = encoder.parts.most_bytes = 1 << 20
    lines = ["".join(chr(0x4E00 + (i * 31 + j) % 5000) for j in range(400)).encode() for i in range(3000)]
    most = 0
    for ids in encoder.encode(lines, b""):
        most = max(most, encoder.words.bytes + encoder.parts.bytes)
    # what one block of texts adds comes on top of the bound
    assert most < 2 * (1 << 20) + 256 * 2 * 8_000 and MOST_BYTES <= 256 << 20


def test_words_are_encoded_once_and_as_in_their_texts():
    from pitwall.llm.packing import WordEncoder, kept_encoder

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ["The car, the CAR: the car!", "Élan élan, naïve Straße; œuvre ÆØÅ ªº µm", "don't 3.5 x_1 a.b? ... 東京 İstanbul", "", "word,,; word"] * 300
    encoder = WordEncoder(path)
    asked, find = [], encoder.words.find
    encoder.words.find = lambda word: asked.append(word) or find(word)
    got = list(encoder.encode([t.encode() for t in texts], b""))
    assert got == [np.array(e.ids, "<u4").tobytes() for e in encoder.whole.encode_batch(texts, add_special_tokens=False)]
    assert len(asked) == len(set(asked)) == len(encoder.words)
    assert kept_encoder(path, 1) is kept_encoder(path, 1)


def test_quality_on_held_out_labels(spark):
    from pitwall.llm.quality import score_quality

    root = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    docs, labels = (spark.read.parquet(str(root / f"{t}.parquet")) for t in ("documents", "labels"))
    shown = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    scored = score_quality(docs, shown).join(labels.join(shown, "doc_id", "left_anti"), "doc_id")
    right = scored.where(F.col("keep") == ((F.col("quality") == 1) & (F.col("toxic") == 0)))
    assert right.count() >= 0.95 * scored.count()


def test_quality_is_learned_from_texts_only(spark, monkeypatch):
    from pitwall.llm import quality

    fitted = []
    fit = quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda rows, target: fitted.extend(rows) or fit(rows, target))
    # made-up texts behind many rows without one, many copies of one text and one row repeated whole
    texts = [None, " \n"] * 1500 + ["the same few words"] * 1000 + [f"plain words number {i}" for i in range(1000)]
    rows = [*enumerate(texts), *[(-1, "a row that is there again")] * 1000]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, labels, sample_rows=300)
    assert scored.where("trim(text) = '\n' OR text IS NULL").where("keep").count() == 3000
    sizes = collections.Counter(r.tobytes() for r in fitted)
    assert all(len(r) > 5 for r in fitted) and 120 <= len(fitted) <= 300
    assert 60 <= len(sizes) and max(sizes.values()) <= 0.7 * len(fitted)


def test_odd_rows_and_empty_tables(spark, odd):
    from pitwall.llm.decontaminate import find_passages
    from pitwall.llm.line_dedup import drop_repeated_lines
    from pitwall.llm.packing import pack_documents
    from pitwall.llm.pseudonyms import pseudonymize
    from pitwall.llm.quality import score_quality
    from pitwall.llm.repeats import remove_repeats
    from pitwall.llm.secrets import find_secrets
    from pitwall.llm.simhash import simhash_groups
    from pitwall.llm.token_counts import count_tokens

    items = spark.createDataFrame([(1, "another text")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    jobs = [
        lambda d: find_passages(d, items),
        lambda d: find_passages(d, items.where("false")),
        drop_repeated_lines,
        remove_repeats,
        simhash_groups,
        lambda d: pseudonymize(d, "k"),
        find_secrets,
        lambda d: count_tokens(d, os.path.join(TOKENIZERS, "piece_bpe_32k.model")),
        lambda d: score_quality(d, labels),
        lambda d: score_quality(d, labels.where("false")),
    ]
    for job in jobs:
        assert job(odd).count() == odd.count()
        assert job(odd.where("false")).count() == 0
    packed = pack_documents(odd, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert packed.count() >= odd.count()
    copies = [r for r in remove_repeats(odd).collect() if r.n_bytes == 180]
    assert len(copies) == 2 and copies[0].kept == copies[1].kept
