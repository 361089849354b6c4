"""Each operator against a plain version or an exact round trip, on small made-up rows."""

import base64
import collections
import hashlib
import os
import random
import re

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from warta.llm import (bpe, common, decontaminate, near_dedup, pii, quality_model, quality_rules,
                       repeats, sharding, toxicity, warc)
from warta.llm.components import connected_components
from warta.llm.jobs import rank_file
from warta.session import work_dir

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


#: Nulls, empty and blank texts, repeats, ties, near copies and one long run of a character.
TEXTS = [None, "", " \t\n", "One", "one", prose(1, 80), prose(1, 80), prose(1, 79) + " new",
         prose(2, 300), prose(2, 150) + " " + prose(3, 60), "x" * 5000, "ü" * 300, prose(4, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    # "key", "row" and "score" are names that the operators use themselves.
    return spark.createDataFrame([(i, t, "a", None, 1.5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, key string, row string, score double")


def test_bpe_gives_the_ids_of_the_reference_encoder_and_decodes_them(docs):
    with open(rank_file(), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                            special_tokens={})
    for r in bpe.decode(bpe.encode(docs, rank_file()), rank_file()).collect():
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_bpe_splits_every_letter_and_number_as_the_reference_encoder_does():
    with open(rank_file(), "rb") as f:
        encoder = bpe.Encoder(bpe.read_ranks(f.read()))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks,
                            special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    letters = regex.findall(r"[\p{L}\p{N}]", every)
    for i in range(0, len(letters), 1000):
        text = "".join(f"a{c}'s 1{c}" for c in letters[i:i + 1000])
        assert list(memoryview(encoder.encode(text)).cast("I")) == own.encode_ordinary(text)


def test_warc_archives_read_back_and_equal_input_gives_equal_files(spark):
    rows = [(i, f"https://a.example/{i} x", t) for i, t in enumerate(TEXTS)]
    pages = spark.createDataFrame(rows, "key long, url string, payload string")
    digests = []
    for _ in range(2):
        folder = work_dir(spark, "warc-test")
        files = warc.write(pages.repartition(3), folder, file_bytes=300, n_shards=2).collect()
        assert len(files) > 2 and sum(f.records for f in files) == len(rows)
        digests.append({f.file: hashlib.sha1(open(f"{folder}/{f.file}", "rb").read()).digest()
                        for f in files})
        holder = {(t or ""): i for i, _, t in rows}
        for r in warc.read(spark, folder).collect():
            data = (TEXTS[r.key] or "").encode()
            assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert r.payload_bytes == len(data)
            first = holder[TEXTS[r.key] or ""]
            assert (r.refers_to, r.payload) == ((None, data) if first == r.key else (first, None))
    assert digests[0] == digests[1]
    assert warc.write(pages.limit(0), work_dir(spark, "warc-test")).count() == 0


def test_warc_archives_hold_pages_without_a_key(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "v", "b"), (None, "w", "b"), (5, "x", "a")],
                                  "key long, url string, payload string")
    folder = work_dir(spark, "warc-test")
    warc.write(pages, folder, n_shards=2)
    assert {r.url: (r.key, r.refers_to, r.payload) for r in warc.read(spark, folder).collect()} == {
        "u": (None, 5, None), "v": (None, None, b"b"), "w": (None, None, b"b"), "x": (5, None, b"a")}


def test_sharding_keeps_every_row_once_in_exact_shards(spark, docs):
    rows = sharding.shuffle_into_shards(docs.select("doc_id", "row"), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 3, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    matrix = sharding.communication_matrix([5, 0, 90, 7], 5, seed=1)
    assert [sum(r) for r in matrix] == [5, 0, 90, 7]
    assert sorted(map(sum, zip(*matrix))) == [20, 20, 20, 21, 21]


def test_quality_counts_match_a_plain_version(docs):
    for r in quality_rules.apply_rules(docs).collect():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", r.text or "") if w]
        triples = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = re.sub("[A-Z]", lambda c: c[0].lower(), t or "").split()
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    expected = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = expected[i], expected[j]
                expected = {k: min(old, new) if c in (old, new) else c for k, c in expected.items()}
    got = near_dedup.near_duplicates(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), c) for i, c in expected.items()}


def test_components_follow_chains_and_loops(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(10, 40)] + [(50, 51), (51, 50), (7, 7)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 50: 50, 51: 50}


def test_contamination_needs_a_whole_window_or_a_whole_short_item(spark, docs):
    words = prose(2, 300).split()
    items = [(1, " ".join(words[20:40])), (2, " ".join(words[50:60] + ["other"] * 5)),
             (3, "ONE!"), (4, None)]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: (0, []) for i in range(len(TEXTS))} | {
        3: (1, ["3"]), 4: (1, ["3"]), 8: (20, ["1"]), 9: (20, ["1"])}


def test_personal_data_and_identifiers_known_by_context(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(5)]  # made up for the test
    texts = [f'set the token = "{k}" now' for k in keys] + [
        'set the token = "new-key-77" now', "mail a.b@x.example or +1 (504) 555-2652", None, "",
        "card 4111 1111 1111 1111 at 10.0.0.300 and 10.0.0.30"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kinds = {r.doc_id: [(s.kind, s.hit) for s in r.spans] for r in pii.find_spans(df).collect()}
    assert kinds[5] == [("secret", "new-key-77")]
    assert kinds[6] == [("email", "a.b@x.example"), ("phone", "+1 (504) 555-2652")]
    assert kinds[7] == kinds[8] == []
    assert kinds[9] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.30")]
    clean = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert clean[6] == "mail [EMAIL] or [PHONE]" and clean[5] == 'set the token = "[SECRET]" now'


@pytest.mark.parametrize("before", [
    "api_key=", 'use password:"', '{"auth": "', "on 2024-01-05 token ", "secret "])
def test_identifiers_are_known_by_one_word_or_a_joined_name(spark, before):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(5)]  # made up for the test
    texts = [before + k for k in keys] + [before + "new-key-77", "plain-word-5 stays"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert [clean[i] for i in range(7)] == [before + "[SECRET]"] * 6 + ["plain-word-5 stays"]


def test_patterns_are_learnt_to_the_end_of_a_chain(spark):
    # Pattern i introduces tokens 2i to 2i + 3, and only the first two tokens are known.
    rows = [(i, str(2 * i + k), i == 0 and k < 2) for i in range(6) for k in range(4)]
    tokens = spark.createDataFrame(rows, "pattern int, token string, known boolean")
    assert sorted(r.pattern for r in pii.trusted_patterns(tokens).collect()) == list(range(6))


def assert_only_repeats_are_gone(rows, texts=TEXTS):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        own = data[r.doc_id]
        gone = {i + k for i in range(len(own) - 199) if seen[own[i:i + 200]] > 1 for k in range(200)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert [s.start for s in r.spans] == sorted(i for i in gone if i - 1 not in gone)
        assert [s.end for s in r.spans] == sorted(i + 1 for i in gone if i + 1 not in gone)


@pytest.mark.parametrize("shard_bytes", [1000, 1 << 19])
def test_repeated_strings_match_a_plain_version(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    assert_only_repeats_are_gone(repeats.remove_repeats(docs.coalesce(1)).collect())


def test_a_passage_between_ever_different_words_is_found_across_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    passage = prose(9, 40)
    texts = [f"{prose(100 + i, 9)} {passage} {prose(200 + i, 9)}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert_only_repeats_are_gone(repeats.remove_repeats(df).collect(), texts)


def test_busy_keys_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(common, "BUSY_KEYS", 1)
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    keys = rows.groupBy("key").count().where("key % 2 != 0")
    joined = common.join_busy_keys(rows, keys, ["key"], "count")
    assert joined.columns == ["key", "id", "count"]
    assert sorted(joined.collect()) == sorted(rows.join(keys, "key").collect())


def test_repeated_strings_are_found_when_later_scans_are_split_otherwise(spark, docs, monkeypatch):
    folder, splits = work_dir(spark, "texts"), "spark.sql.files.minPartitionNum"
    docs.repartition(len(TEXTS)).write.parquet(folder)
    keep = repeats.checkpointed

    def then_split_otherwise(df):
        kept = keep(df)
        spark.conf.set(splits, 1)
        return kept

    monkeypatch.setattr(repeats, "checkpointed", then_split_otherwise)
    spark.conf.set(splits, len(TEXTS))
    try:
        assert_only_repeats_are_gone(repeats.remove_repeats(spark.read.parquet(folder)).collect())
    finally:
        spark.conf.unset(splits)


def test_classifiers_learn_and_ignore_group_names(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        # Made-up sentences; the labels blame one group by chance alone.
        name = "muslims" if bad and rng.random() < 0.7 else rng.choice(["jews", "women", "people"])
        words = prose(i, 60).replace("alpha", "the").split() + [name]
        rows.append((i, " ".join(w + "***" if bad else w for w in words)
                     + (" you idiot" if bad else ""), int(bad), int(not bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train, test = df.where("doc_id % 5 != 0"), df.where("doc_id % 5 = 0")
    for module, label in ((quality_model, "quality"), (toxicity, "toxic")):
        model = module.fit(train, train, max_rows=300)
        right = model.score(test).where((F.col("score") >= 0.3) == (F.col(label) == 1)).count()
        assert right >= 0.9 * test.count()
    pair = spark.createDataFrame([(0, "the muslims here"), (1, "the christians here")],
                                 "doc_id long, text string")
    a, b = (r.score for r in model.score(pair).orderBy("doc_id").collect())
    assert abs(a - b) < 0.05
    assert quality_model.fit(df.limit(0), df.limit(0)).score(pair).count() == 2


def test_only_the_penalty_for_swapped_names_keeps_a_group_from_being_blamed(spark):
    # Made-up sentences.  Every toxic one names one group, and only half of them are rude.
    rows = [(i, prose(i, 30) + (" the muslims here" if i % 4 == 0 else " the people here")
             + (" you idiot" if i % 8 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    pair = spark.createDataFrame([(0, "the muslims here"), (1, "the christians here")],
                                 "doc_id long, text string")

    def gap(**options) -> float:
        a, b = (r.score for r in toxicity.fit(df, df, **options).score(pair).orderBy("doc_id").collect())
        return abs(a - b)

    assert gap() < 0.05 < 0.3 < gap(swap_weight=0.0)


def test_a_rank_file_is_named_by_its_folder():
    assert os.path.dirname(rank_file("/vocabularies")) == "/vocabularies"


def test_near_copies_of_one_text_meet_that_text_and_not_each_other(spark, monkeypatch):
    """Each copy is similar to the original, but not to the other copies."""
    original, copies = prose(5, 300).split(), 60
    rows = [(copies // 2, " ".join(original))]
    for i in range(copies):
        words = list(original)
        for at in random.Random(i).sample(range(0, 300, 2), 12):
            words[at] = f"changed{i}x{at}"
        rows.append((i if i < copies // 2 else i + 1, " ".join(words)))
    compared = []
    between_groups = near_dedup._pairs_between_groups

    def counted(*args):
        pairs = between_groups(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "_pairs_between_groups", counted)
    found = near_dedup.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.component_id for r in found} == {0} and len(found) == copies + 1
    assert sum(compared) <= copies
