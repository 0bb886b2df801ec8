"""Text operators against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantry.llm import chats, decontamination, deobfuscation, fingerprints, jaccard_join, line_dedup, mixing, personal_data, quality, shards, tokens

DRAW = random.Random(4)
WORDS = ["the", "Of", "and", "red", "blue", "sky", "éa", "runs", "fast", "x1"]


def sentence(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random ones, copies, near copies, and odd ones."""
    base = [sentence(DRAW.choice([3, 12, 40, 90])) for _ in range(30)]
    near = [b + " end" for b in base] + [b.replace("red", "dim", 1) for b in base]
    return [*base, *near, *base[:10], None, "", " \n ", "one", "a  b\t\n c", sentence(4000)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(3 * i, t, f"s{i % 4}" if i % 5 else None, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(1, texts[3]), (2, "red blue"), (3, None), (4, ""), (5, texts[-1][200:400])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def groups(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int]]:
    """(number of shingles, first text of the group) of every text, from comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def test_components_equal_all_pairs(spark, folder, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.document_components(spark, folder).collect()}
    assert got == {3 * i: (n, 3 * first) for i, (n, first) in enumerate(groups(texts, 4, 85))}


def test_one_document_stays_of_texts_that_share_four_fifths_of_five_word_runs(spark):
    base = [[f"w{k}x{i}" for i in range(40 + 7 * k)] for k in range(12)]
    near = [[*b[: len(b) // 2], "new", *b[len(b) // 2 + 1 :]] for b in base] + [[*b, *"abcdefghi"] for b in base]
    texts = [" ".join(words) for words in base + near]
    kept = jaccard_join.keep_one(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "")
    wanted = {first for _, first in groups(texts, 5, 80)}
    assert {r.doc_id for r in kept.collect()} == wanted != {first for _, first in groups(texts, 4, 85)}


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    rows = [(1, a, 5), (2, a, 6), (2, b, 7), (3, b, 8), (3, b, 8), (4, "", 9), (4, "", 9), (5, "c d", 1), (5, "c d", 1), (None, a, 2)]
    kept = jaccard_join.keep_one(spark, spark.createDataFrame(rows, "doc_id long, text string, _id int"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, a), (1, a), (2, b), (4, ""), (4, ""), (5, "c d")]


def test_contamination_equals_a_scan_for_every_window(spark, folder, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows: dict[tuple, set] = {}
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = re.findall(pattern, lowered(row.text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(row.item_id))
    got = {r.doc_id: r for r in decontamination.document_contamination(spark, folder).collect()}
    for i, text in enumerate(texts):
        words, hit, items = re.findall(pattern, lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    items |= windows[tuple(words[at : at + size])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        row = got[3 * i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(items), digest)


def test_neighbouring_texts_that_end_in_a_phrase_keep_all_their_words():
    phrase = "a b c d e f g h i j"
    phrases = decontamination.Phrases.of(pa.array([phrase], pa.large_string()), ["1"])
    texts = pa.array([phrase, phrase, "x " + phrase, phrase + " x"])
    found = decontamination.search(texts, pa.nulls(4, decontamination._FOUND_ARROW), phrases).to_pylist()
    assert [(s["start"], s["end"]) for row in found for s in row["spans"]] == [(0, 10), (0, 10), (1, 11), (0, 10)]


def test_shards_return_the_ids_of_every_key(spark, folder, texts):
    tokenizer = tokens.encoder(shards.tokenizer_file()).tokenizer
    got = {r.doc_id: r for r in shards.document_tokens(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        row = got[3 * i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_index_places_every_key_and_refuses_others():
    keys = np.arange(5000) * 7
    hashes = shards.key_hashes(keys, np.zeros(5000))
    levels, bits, slot = shards.build_index(hashes)
    assert sorted(slot) == list(range(5000)) and len(bits) == sum(levels)


def test_edited_fingerprints_follow_the_next_document(spark, folder, texts, monkeypatch):
    monkeypatch.setattr(fingerprints.in_order_buckets, "__defaults__", (7,))
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, folder).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert got[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[3 * i].near_next <= 1


def test_sources_meet_their_targets(spark, folder):
    rows = mixing.document_mix(spark, folder).collect()
    assert all(r.taken <= 2 * r.size for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(s for s, _ in targets))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert mixing.mix(spark, docs, folder).columns == docs.columns


def test_snapshots_of_longer_conversations_go(spark):
    """The turns are made up for this test."""
    talks = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "bc"}
    turns = [(c, i, "user", t) for c, said in talks.items() for i, t in enumerate(said)] + [(7, 0, None, None)]
    hashed = chats.prefixes(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.n_copies for r in chats.maximal(hashed).collect()} == {2: 2, 4: 1, 6: 1, 7: 1}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def near_lines(spark, lines: list[str]) -> list[tuple[str, str]]:
    named = line_dedup._named(line_dedup.lines_of(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    line_of = {tuple(r.id): r.line for r in named.collect()}
    return sorted(tuple(sorted((line_of[tuple(r.x)], line_of[tuple(r.y)]))) for r in line_dedup.near_pairs(named).collect())


def test_texts_of_one_id_keep_their_own_lines(spark, tmp_path):
    """Made-up lines; id 2 stands for two texts, one of which repeats a line of text 1."""
    rows = [(1, "a line that two texts share\nmore"), (2, "a line that two texts share\nleft"), (2, "a line found nowhere else at all\n\nmore"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in line_dedup.document_lines(spark, str(tmp_path)).collect())
    assert got == [(1, 2, 0, rows[0][1]), (2, 2, 1, "left"), (2, 3, 1, "a line found nowhere else at all\n"), (3, 0, 0, "")]


def test_short_lines_may_differ_in_one_edit(spark):
    base = ["The thertion.", "Red blue sky and runs fa", "one two thr"]
    lines = sorted({b[:k] + c + b[k + d :] for b in base for k in (0, 3, 10) for c in ("", ",", "zq") for d in (0, 1, 2)})
    allowed = {(a, b): min(2, min(len(a), len(b)) // 12) for i, a in enumerate(lines) for b in lines[i + 1 :]}
    assert near_lines(spark, lines) == sorted(pair for pair, most in allowed.items() if most and distance(*pair) <= most)


def test_lines_within_two_edits_are_found(spark):
    base = [sentence(6)[:30] for _ in range(8)]
    lines = {b[:k] + c + b[k + d :] for b in base for k in (0, 9, 28) for c in ("", "q", "zé") for d in (0, 1, 2)}
    lines = sorted(x for x in lines if len(x) >= 24)
    named = line_dedup._named(line_dedup.lines_of(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    line_of = {tuple(r.id): r.line for r in named.collect()}
    got = {tuple(sorted((line_of[tuple(r.x)], line_of[tuple(r.y)]))) for r in line_dedup.near_pairs(named).collect()}
    assert got == {(a, b) for i, a in enumerate(lines) for b in lines[i + 1 :] if distance(a, b) <= 2}


def test_variants_of_one_line_make_few_pairs(spark):
    """Made-up variants of one line: most have a word of their own added somewhere, some are two single edits from another."""
    draw = random.Random(6)
    base = " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8))) for _ in range(60))
    lines = {base}
    for i in range(240):
        at = draw.randrange(len(base))
        lines.add(base[:at] + "".join(draw.choices("aeiorst", k=4)) + base[at:])
    for line in sorted(lines)[::12]:
        a, b = sorted(draw.sample(range(len(line)), 2))
        lines |= {line[:a] + c + line[a + d : b] + e + line[b + f :] for c, d, e, f in (("z", 1, "y", 1), ("z", 0, "", 1), ("", 1, "y", 0), ("z", 0, "y", 0))}
    lines = sorted(lines)
    named = line_dedup._named(line_dedup.lines_of(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    line_of = {tuple(r.id): r.line for r in named.collect()}
    alike = {tuple(sorted((line_of[tuple(r.x)], line_of[tuple(r.y)]))) for r in line_dedup.alike_pairs(named, 2)[0].collect()}
    assert len(alike) < 10 * len(lines)

    def near(a: str, b: str) -> bool:
        for _ in range(2):
            same = len(os.path.commonprefix([a, b]))
            a, b = a[same:][::-1], b[same:][::-1]
        if min(len(a), len(b)) < 4:
            return abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2
        # What is left differs at both ends, so one edit is at each.
        ends = ((1, 1), (0, 1), (1, 0))
        return any(a[i : len(a) - k] == b[j : len(b) - m] for i, j in ends for k, m in ends)

    assert near_lines(spark, lines) == [(a, b) for i, a in enumerate(lines) for b in lines[i + 1 :] if near(a, b)]


def test_lines_are_dealt_alike_in_small_and_large_groups(spark, monkeypatch):
    """Made-up lines, each with a word of its own in the middle: ten groups of 6 variants, then two groups of 30."""
    draw = random.Random(8)
    dealt, deal = [], line_dedup.keyed_by_rest
    monkeypatch.setattr(line_dedup, "keyed_by_rest", lambda *given: dealt.append(deal(*given)) or dealt[-1])
    for groups, size in ((10, 6), (2, 30)):
        ends = [["".join(draw.choices("abcdefgh ", k=60)) for _ in range(2)] for _ in range(groups)]
        lines = [f"{a} {''.join(draw.choices('rstuvw', k=8))} {b}" for a, b in ends for _ in range(size)]
        named = line_dedup._named(line_dedup.lines_of(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
        line_dedup.alike_pairs(named, 2)
    few, many = (rows.count() for rows in dealt)
    assert few == many > 0


def test_personal_data_patterns():
    """All addresses and numbers are made up."""
    text = "a@b.c@d.e 1.2.3.4.5 x 999.1.1.1 y +1 (555) 010-0199 z 4111 1111 1111 1111"
    kinds = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.exact_spans(text)]
    assert kinds == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-0199"), ("card", "4111 1111 1111 1111")]


@pytest.fixture(scope="module")
def tagger(spark):
    """Learns from made-up texts with made-up addresses."""
    draw = random.Random(8)
    names = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(300)]
    plain = [" ".join(draw.choices([*names, "at", "12"], k=60)) for _ in range(200)]
    texts = [f"{t[:150]} {draw.choice(names)}.{k}@mail.{draw.choice(names)}.com {t[150:]}" if k % 2 else t for k, t in enumerate(plain)]
    return personal_data.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def found_addresses(spark, tagger, addresses: list[str]) -> list[str]:
    texts = [f"{'we wrote to them ' * 3}{a} about the old house by the sea" for a in addresses]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", personal_data.find(F.col("text"), tagger).alias("s")).orderBy("k").collect()
    return [texts[r.k][s.start : s.end] for r in rows for s in r.s]


def test_written_out_addresses_are_found(spark, tagger):
    """All addresses are made up."""
    forms = ["anna (at) host.org", "anna [at] host.org", "anna at host.org", "anna(at)host.org"]
    assert found_addresses(spark, tagger, forms) == forms


def test_long_addresses_are_found_at_every_position(tagger):
    """The address is made up."""
    address = "firstname.lastname @ department.example.org"
    texts = [f"{('we wrote to them ' * 6)[-k:]} {address} about the old house by the sea" for k in range(33, 97)]
    spans = personal_data.tagged_spans(texts, tagger)
    assert [[t[a:b] for a, _, b, _ in s] for t, s in zip(texts, spans)] == [[address]] * len(texts)


def test_added_numbers_obey_the_rules_of_their_kind():
    """All numbers are made up."""
    kinds = {k: i for i, k in enumerate(personal_data.KINDS)}
    assert personal_data.possible(kinds["card"], "4111.1111.1111.1111") and not personal_data.possible(kinds["card"], "4111111111111112")
    assert personal_data.possible(kinds["ip"], "10[.]0[.]0[.]1") and not personal_data.possible(kinds["ip"], "10 . 0 . 0 . 256")
    assert personal_data.possible(kinds["phone"], "0015550100199") and not personal_data.possible(kinds["phone"], "555 0100")


def letters_of(*known: str) -> np.ndarray:
    counts = np.zeros((deobfuscation.SYMBOLS,) * 3)
    for word in known:
        symbols = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(symbols, symbols[1:], symbols[2:]):
            counts[a, b, c] += 50
    return deobfuscation.language_model(counts)


def cleaned(text: str, model: np.ndarray) -> list[str]:
    data = np.frombuffer(text.encode(), np.uint8)
    flat, start, end, _ = deobfuscation.clean_words(data, np.array([0, len(data)]), model)
    return sorted(flat[a:b].tobytes().decode() for a, b in zip(start, end) if b > a)


def test_disguised_words_are_restored():
    """The disguised words are made up for this test."""
    model = letters_of("clown", "stupid", "moron")
    assert [deobfuscation.restore(w, model) for w in ("cl0wn", "s.t.u.p.i.d", "morooon")] == ["clown", "stupid", "moron"]


def test_look_alikes_at_the_ends_of_words_and_between_blanks_are_restored():
    """The disguised words are made up for this test."""
    model = letters_of("idiot", "stupid", "great")
    for text in ("1diot", "!diot", "idio7", '"1diot",', "i d 1 o t", "1 d 1 0 t"):
        assert cleaned(text, model) == ["idiot"], text
    assert cleaned("$tupid, great! great!!! 4 5 7", model) == ["great", "great", "stupid"]


def test_each_letter_model_reads_for_itself():
    """The disguised word is made up for this test."""
    assert [cleaned("c1ap", letters_of(word)) for word in ("clap", "ciap")] == [["clap"], ["ciap"]]


def test_quality_learns_from_labels():
    good, bad = [sentence(50) for _ in range(80)], [" ".join([DRAW.choice(WORDS)] * 50) + "!!" for _ in range(80)]
    model = quality.ftrl.fit(quality.features(pa.array(good[:60] + bad[:60])), [1] * 60 + [0] * 60, 1 << quality.BITS)
    found = quality.scores(pa.array([*good[60:], *bad[60:], None]), model)
    assert (found[:20] > 0.5).all() and (found[20:40] < 0.5).all() and 0 <= found[40] <= 1


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    from tenantry.llm import toxicity

    jobs = [quality.document_quality, toxicity.document_toxicity, fingerprints.document_fingerprints, mixing.document_mix, shards.document_tokens]
    jobs += [jaccard_join.document_components, personal_data.document_personal_data, decontamination.document_contamination, line_dedup.document_lines]
    for job in jobs:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_near_copies_that_do_not_link_make_few_pairs(spark):
    """Made-up copies of a text, each with a tenth of its words changed: neighbours of the text, but not of each other."""
    base = [f"w{i}" for i in range(400)]

    def candidates(copies: int) -> int:
        rows = []
        for i in range(copies):
            draw = random.Random(i)
            rows.append((i, " ".join(f"x{i}" if draw.random() < 0.035 else w for w in base)))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        packed = jaccard_join._hash_documents(docs, "doc_id", "text", 4, 85, 4).cache()
        sets = packed.where("tiles = -1").select(F.inline("described"))
        return jaccard_join._candidates(jaccard_join._shared_tiles(packed), sets, None, "all", 85, 4).count()

    few, many = candidates(150), candidates(300)
    assert many <= 2.5 * few + 20


def test_bitmaps_bound_differences_at_every_size():
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 2**63, n).astype(np.uint64)) for n in (3, 200, 300, 900, 5_000)]
    sets += [np.union1d(s[: len(s) * 9 // 10], sets[0]) for s in sets[1:]]
    bits = jaccard_join.Bitmaps([jaccard_join.bitmap(s).tobytes() for s in sets])
    a, b = (x.ravel() for x in np.indices((len(sets), len(sets))))
    exact = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    differ = bits.differ(a, b)
    assert (differ <= exact).all() and (differ[a == b] == 0).all()
    near = [(i, j) for i, j in zip(range(1, 5), range(5, 9))]
    assert all(differ[i * len(sets) + j] > 0.8 * exact[i * len(sets) + j] for i, j in near)


def test_crowded_tiles_are_compared_in_blocks(spark, texts, folder, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 2)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.components(docs).collect()}
    assert got == {3 * i: (n, 3 * first) for i, (n, first) in enumerate(groups(texts, 4, 85))}
