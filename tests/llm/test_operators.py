"""The corpus operators against plain-Python versions of their definitions, on small odd tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ticksnap.llm import (
    conversation_trie,
    decontamination,
    importance,
    language_model,
    licenses,
    periodic_runs,
    quality_rules,
    repeated_lines,
    repeated_text,
    sentencepieces,
    simhash,
    token_counts,
    token_files,
)
from ticksnap.llm.batches import SPACED, split_words
from ticksnap.session import new_run_dir, session_setting

# Columns whose names the operators use themselves must not get in the way.
SCHEMA = "doc_id bigint, text string, lang string, id string, doc string, gram string, no string, row string, fingerprint string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = prose(40), prose(9)
    near = prose(150).split()
    copies = [" ".join(near[:i] + [w] + near[i + 1 :]) for i, w in ((3, "x"), (70, "y"), (120, "z"))]
    return [
        None, "", " ", "\n\n", "a", "a b", *copies, copies[0], prose(60), f"{prose(30)} {passage} {prose(30)}",
        f"{passage} {prose(10)}", f"{prose(8)}\n{line}\n{prose(9)}", f"{line}\n{prose(9)}\n{line}\nok\n{line}\nok",
        "na na " * 60, "  two  spaces \t and\x0btabs  ", "The MIT License. Apache License; mit license",
        "licensed under the GNU General\nPublic License", "<|endoftext|> x# $5 | 日本語 😀", prose(3000).upper(),
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, *["clash"] * 6) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def by_id(result) -> dict:
    rows = result.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _assert_windows_are_cut(docs, texts, size=40):
    got = by_id(repeated_text.remove_repeats(docs, size=size, gram=8))
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(x[i : i + size] for x in data.values() for i in range(len(x) - size + 1))
    for i, x in data.items():
        gone = np.zeros(len(x) + 1, int)
        for at in range(len(x) - size + 1):
            if seen[x[at : at + size]] > 1:
                gone[at : at + size] = 1
        kept = bytes(b for b, g in zip(x, gone) if not g)
        want = (len(x), len(x) - len(kept), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
        assert tuple(got[i][1:5]) == want


def test_repeated_text_equals_counting_all_windows(docs, texts):
    _assert_windows_are_cut(docs, texts)


def test_repeats_across_the_borders_of_blocks(spark):
    rng, block = random.Random(3), repeated_text._BLOCK
    text = "".join(rng.choices("abcdefghijklmnop ", k=2 * block + 5000))
    copied = [(block - 300, 700), (2 * block - 900, 450), (77, 205)]  # the first two lie over borders
    rows = [(0, text), (1, " ".join(f"<{text[a : a + n]}>" for a, n in copied)), (2, text[50:249])]
    got = by_id(repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")))
    whole = sum(n for _, n in copied)
    assert [(got[i]["n_removed"], got[i]["n_spans"]) for i in range(3)] == [(whole, 3), (whole, 3), (0, 0)]


def test_a_header_with_many_continuations_is_read_in_bounded_parts(spark, texts, monkeypatch):
    rng = random.Random(8)
    header, some = "".join(rng.choices("abcdefgh ", k=90)), ["".join(rng.choices("abcdefgh ", k=30)) for _ in range(9)]
    many = {100 + i: f"{header}{some[i % 9][: i % 12]}{''.join(rng.choices('stuvwxyz ', k=60))}" for i in range(120)}
    counted, count = [], repeated_text.counted_spans

    def noted(marked, **sizes):
        counted.append(marked.count())
        return count(marked, **sizes)

    monkeypatch.setattr(repeated_text, "counted_spans", noted)
    monkeypatch.setattr(repeated_text, "PART_SIZE", 20)
    rows = spark.createDataFrame(list((texts | many).items()), "doc_id bigint, text string")
    _assert_windows_are_cut(rows, texts | many)
    assert counted and counted[0] > repeated_text.PART_SIZE


def test_interval_scan_finds_partners_beyond_neighbours():
    # "b" shares most to the left with the last member, though another one sorts between them
    after, before = [b"aaaa", b"aaab", b"aabb"], [b"xyz", b"q", b"xyw"]
    assert sorted(repeated_text.repeat_spans(before, after, 4)) == [(0, 2, 2), (2, 2, 2)]


def test_simhash_equals_all_pairs(docs, texts):
    def mark(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: mark(t) for i, t in texts.items()}
    group = {i: i for i in marks}
    for _ in marks:
        for i, a in marks.items():
            group[i] = min(group[j] for j, b in marks.items() if (a ^ b).bit_count() <= 3)
    got = by_id(simhash.simhash_groups(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{m:016x}", group[i]) for i, m in marks.items()}


def test_large_shards_are_compared_in_parts(spark):
    rng = random.Random(1)
    values = {sum(1 << b for b in rng.sample(range(40), 2)) for _ in range(60)}
    marks = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = [tuple(link) for link in simhash.near_links(marks, part_size=7).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        least = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        return least

    assert groups(links) == groups([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3])


def test_pieces_equal_the_library_at_any_chunk_size(docs, texts, folder):
    from sentencepiece import SentencePieceProcessor

    proto = (folder / "piece_bpe_32k.model").read_bytes()
    model = SentencePieceProcessor(model_proto=proto)
    encoded = sentencepieces.encode_documents(docs, proto, chunk_chars=45)
    got = by_id(sentencepieces.decode_documents(encoded, proto))
    assert {i: r["ids"] for i, r in got.items()} == {i: model.encode(t or "") for i, t in texts.items()}
    assert {i: r["text"] for i, r in got.items()} == {i: t or "" for i, t in texts.items()}


def test_token_files_and_counts_equal_the_library(spark, docs, texts, folder):
    from tokenizers import Tokenizer

    spec = (folder / "byte_bpe_50k.json").read_text()
    ids = {i: Tokenizer.from_str(spec).encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = by_id(token_counts.token_counts(docs, spec, limit=50))
    assert {i: (r["n_tokens"], r["over_limit"]) for i, r in counted.items()} == {i: (len(x), len(x) > 50) for i, x in ids.items()}

    assert {i: r["n_bytes"] for i, r in counted.items()} == {i: len((t or "").encode()) for i, t in texts.items()}
    manifest = token_files.write_token_files(docs, new_run_dir(spark, "test"), spec, 2)
    got, start = by_id(token_files.read_token_files(manifest)), 0
    for i in sorted(ids):
        whole = np.array([*ids[i], 2], "<u4").tobytes()
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids[i]) + 1, zlib.crc32(whole))
        start += len(ids[i]) + 1


def test_encoder_equals_the_library_when_its_table_is_full(folder):
    from tokenizers import Tokenizer

    from ticksnap.llm.vocab import CachedEncoder

    spec = (folder / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(spec)
    special = [t.content for t in library.get_added_tokens_decoder().values()]
    # Texts made up for the test.
    texts = ["", " ", "a, b. c", "End. End, End.. End.", "x1, x1. 2. ,", "  two  blanks \n here.", "né, né. 漢字, 漢字.", "\u3000 wide \u00a0.", ",", "a,",
             "it's. it's", *[f"word {t}, word{t} {t}. end." for t in special], "a, b. c"]
    encoder = CachedEncoder(spec, capacity=4)
    for some in (texts, texts[::-1], texts[2:3], []):
        ids, starts = encoder.encode(pa.array(some, pa.large_string()))
        got = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in some]
        assert encoder.count(pa.array(some, pa.large_string())).tolist() == [len(x) for x in got]


def test_documents_are_read_from_the_files_that_can_hold_them(spark, folder, monkeypatch):
    from tokenizers import Tokenizer

    spec = (folder / "byte_bpe_50k.json").read_text()
    rows = [(i, f"text {i}") for i in range(400)] + [(None, "no id"), (None, None), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        manifest = token_files.write_token_files(docs, new_run_dir(spark, "test"), spec, 2)
    opened, read = [], token_files.read_frames
    with monkeypatch.context() as watched:
        watched.setattr(token_files, "read_frames", lambda path, wanted: opened.append(path) or read(path, wanted))
        found = token_files.read_documents(manifest, [7, None, 999])
    texts = {k: sorted(Tokenizer.from_str(spec).decode(x[:-1].tolist()) for x in v) for k, v in found.items()}
    assert texts == {7: ["again", "text 7"], None: ["", "no id"]}
    assert 0 < len(opened) < manifest.count()
    assert token_files.read_token_files(manifest).count() == len(rows)


def test_damaged_frames_are_refused(tmp_path):
    path = str(tmp_path / "x.ids.zst")
    token_files.write_frames(path, [(1, b"abcd" * 9), (2, b"efgh")])
    data = bytearray(Path(path).read_bytes())
    data[8] ^= 0xFF
    Path(path).write_bytes(bytes(data))
    with pytest.raises(Exception):
        list(token_files.read_frames(path))
    assert list(token_files.read_frames(path, {2})) == [(2, b"efgh")]


def test_importance_sample_equals_its_formula(spark):
    rng = random.Random(2)
    good, junk = [f"w{i}" for i in range(60)], [f"j{i}#" for i in range(60)]
    texts = {i: " ".join(rng.choices(junk if i % 5 == 0 else good, k=80)) for i in range(500)} | {500: None, 501: "W1 w2", 502: "W1 w2"}
    docs = spark.createDataFrame([(i, t, *["clash"] * 4) for i, t in texts.items()], "doc_id bigint, text string, weight string, rank string, id string, log_ratio string")
    target = [i for i in texts if i % 5 and i < 200]
    got = by_id(importance.importance_sample(docs, docs.where("doc_id % 5 > 0 AND doc_id < 200"), 0.8))

    def features(text):
        words = [xxhash.xxh64_intdigest(w) for w in (text or "").lower().split()]
        mix, size = int(importance._MIX), 1 << 64
        pairs = [(a * mix % size ^ b) * mix % size for a, b in zip(words, words[1:])]
        return [x * importance.BUCKETS >> 64 for x in words + pairs]

    raw, own = Counter(b for t in texts.values() for b in features(t)), Counter(b for i in target for b in features(texts[i]))
    base = {b: (raw[b] + 1) / (sum(raw.values()) + importance.BUCKETS) for b in raw}
    mass = importance.PRIOR * importance.BUCKETS
    ratio = {b: np.log((own[b] + mass * base[b]) / (sum(own.values()) + mass) / base[b]) for b in raw}
    for i, t in texts.items():
        assert got[i]["log_ratio"] == pytest.approx(sum(ratio[b] for b in features(t)), abs=1e-9)
    ranked = sorted(got.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == [*range(1, 504)] and [r["kept"] for r in ranked] == [k < round(0.8 * 503) for k in range(503)]
    held_out = [(got[i]["kept"], i % 5 > 0) for i in range(200, 500)]
    assert np.mean([kept == wanted for kept, wanted in held_out]) > 0.9


def test_license_phrases_and_quoted_templates(docs, texts):
    got = by_id(licenses.license_scan(docs))
    for i, text in texts.items():
        words = words_of(text)
        places = [(at, label) for p, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        want = (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(got[i][1:6]) == want


def test_each_license_text_gets_its_own_label(spark):
    templates = [(label, text) for label, own in licenses.license_templates().items() for text in own]
    assert len(templates) > 25
    reworded = [text if len(text) < 100 else f"{text[: len(text) // 3]} reworded {text[len(text) // 3 :]}" for _, text in templates]
    rows = [(i, f"so {text} and so on") for i, text in enumerate(reworded)]
    got = by_id(licenses.license_scan(spark.createDataFrame(rows, "doc_id int, text string")))
    for i, (label, _) in enumerate(templates):
        assert set(got[i]["labels"].split(",")) - set(got[i]["base_labels"].split(",")) <= {label}
        assert label in got[i]["labels"].split(",")


def test_covered_shares_equal_the_best_chain_of_words():
    rng = random.Random(2)
    for _ in range(150):
        template, text = rng.choices("abc", k=rng.randint(5, 15)), rng.choices("abcd", k=rng.randint(2, 30))
        scanner = licenses.LicenseScanner({"mit license": "mit"}, {"x": [" ".join(template)], "y": [" ".join(rng.choices("abc", k=12))]})
        _, covered = scanner.scan(np.array([scanner.words.get(w, 0) for w in text]))
        runs = [(i, j) for i in range(len(text) - 4) for j in range(len(template) - 4) if text[i : i + 5] == template[j : j + 5]]
        pairs = {(i + k, j + k) for i, j in runs for k in range(5)}
        best = np.zeros((len(text) + 1, len(template) + 1), int)
        for i in range(len(text)):
            for j in range(len(template)):
                best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + ((i, j) in pairs))
        assert round(covered.get(1, (0,))[0] * len(template)) == best[-1, -1]


def test_quality_counts(docs, texts, folder):
    got = by_id(quality_rules.quality_rules(docs, (folder / "piece_bpe_32k.model").read_bytes()))
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        again = {at + k for at, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(got[i][1:6]) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def _prose(seed: int, n: int) -> str:
    """Made-up prose: common words in random order."""
    common = (
        "the of and a to in is was he for it with as his on be at by had not are but from or have an they which one you were her all"
        " she there would their we him been has when who will more no if out so said what up its about into than them can only other new"
        " some could time these two may then do first any my now such like our over man me even most made after also did many before"
        " must through back years where much your way well down should because each just those people how too little state good very make"
        " world still own see men work long get here between both life being under never day same another know while last might us great old"
    ).split()
    return " ".join(random.Random(seed).choices(common, k=n))


def _kept(spark, folder, texts: dict[int, str]) -> dict[int, bool]:
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id bigint, text string, lang string")
    return {i: r["kept"] for i, r in by_id(quality_rules.quality_rules(docs, (folder / "piece_bpe_32k.model").read_bytes())).items()}


def test_a_rare_character_does_not_reject_a_document(spark, folder):
    texts = {i: _prose(i, 60 + 5 * i) for i in range(60)}
    rare = {100: f"{_prose(100, 55)} \U0001f1eb\U0001f1f7", 101: f"{_prose(101, 300)} \U0001fae0", 102: f"\u3251 {_prose(102, 900)}"}
    foreign = {103: f"{_prose(103, 100)} {'\U0001fae0\u3251 ' * 40}{' '.join(map(chr, range(0x13000, 0x13060)))}"}
    kept = _kept(spark, folder, texts | rare | foreign)
    assert [kept[i] for i in (100, 101, 102, 103)] == [True, True, True, False]


def test_copies_do_not_set_the_bands_of_other_documents(spark, folder):
    texts = {i: _prose(i, 80 + 20 * i) for i in range(60)}
    alone = _kept(spark, folder, texts)
    long_words = " ".join(f"{a} {b}" for a, b in zip(_prose(70, 150).split(), ["information", "government", "development"] * 50))
    copies = {1000 + i: long_words for i in range(300)}
    near = {2000 + i: " ".join([*long_words.split()[: i % 290], f"x{i}", *long_words.split()[i % 290 :]]) for i in range(300)}
    assert all(alone.values())
    for more in (copies, near):
        kept = _kept(spark, folder, texts | more)
        assert {i: kept[i] for i in texts} == alone


def test_entropy_does_not_fall_with_length(folder):
    proto = (folder / "piece_bpe_32k.model").read_bytes()
    texts = pa.array([_prose(1, 400), _prose(2, 200_000), " ".join(random.Random(3).choices(_prose(3, 12).split(), k=400))], pa.large_string())
    usual, long, poor = quality_rules.token_fit(split_words(texts, SPACED), proto)[2]
    assert abs(long - usual) < 0.02 < usual - poor


def test_contamination_equals_sliding_windows(spark, docs, texts):
    items = [("b", " ".join(words_of(texts[11])[28:60])), ("a", "Apache  LICENSE!"), ("c", None), ("d", "..."), ("a", "two spaces and tabs")]
    got = by_id(decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string")))
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    assert any(r["n_hit"] > 20 for r in got.values())
    for i, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        want = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
        assert tuple(got[i][1:]) == want


def _assert_copied_runs_are_cut(docs, texts):
    lines = {i: t.split("\n") for i, t in texts.items() if t is not None}
    gone, size, repeats = {i: set() for i in lines}, 1, True
    while repeats:  # runs of every length
        seen, repeats = set(), False
        for i in sorted(lines):
            for at in range(len(lines[i]) - size + 1):
                run = tuple(lines[i][at : at + size])
                repeats |= run in seen
                if run in seen and sum(map(len, run)) >= repeated_lines.MIN_CHARS:
                    gone[i] |= set(range(at, at + size))
                seen.add(run)
        size += 1
    want = {i: None if t is None else "\n".join(x for n, x in enumerate(lines[i]) if n not in gone[i]) for i, t in texts.items()}
    result = repeated_lines.drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "line_counts"]
    assert {i: r["text"] for i, r in by_id(result).items()} == want
    return want


def test_repeated_lines_equal_a_search_of_runs_of_every_length(docs, texts):
    _assert_copied_runs_are_cut(docs, texts)


def test_runs_of_short_lines_are_cut_whole(spark):
    rng, line = random.Random(4), lambda n: "".join(rng.choices("abcdefghij", k=n))
    short, mixed, blank = [line(9), line(8), line(9)], [line(40), line(5), line(5)], [line(12), *[""] * 9, line(11)]
    texts = {k: "\n".join([line(30), *run, line(30)]) for k, run in enumerate((short, mixed, blank, short, mixed, blank, short[:2], blank[:10]))}
    texts |= {10 + k: "\n".join(rng.choices([line(3), line(6), line(8), "", line(2)], k=25)) for k in range(12)} | {30: "", 31: None, 32: "\n" * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    left = _assert_copied_runs_are_cut(docs, texts)
    assert [left[k].count("\n") for k in (3, 4, 5, 6, 7)] == [1, 1, 1, 3, 11]


def test_pipeline_with_repeated_rows_and_missing_ids(spark, tmp_path):
    prose = {i: _prose(i, 200 + i) for i in range(12)}
    leaked = _prose(50, 30)
    rows = [(i, t, "en", "web", len(t)) for i, t in prose.items()]
    rows += [rows[3]] * 2 + [(None, _prose(i, 220), "en", "web", 0) for i in (20, 21)]
    rows += [(None, f"{_prose(22, 150)} {leaked}", "en", "web", 0), (None, "too short", "en", "web", 0), (5, _prose(23, 230), "en", "web", 0)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert Counter(ids) == Counter([*prose, 5, None, None])


def test_pipeline_with_an_empty_table_and_unusual_columns(spark, tmp_path):
    items = spark.createDataFrame([("a", _prose(50, 30))], "item_id string, text string")
    rows = [(i, _prose(i, 200 + i), "x", "y", "z") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_key string, row string, line_counts string")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        items.write.parquet(str(tmp_path / name / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, str(tmp_path / "full")).columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path / "full")).count() == 5
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


def test_rows_with_equal_id_and_text_all_stay(spark, texts, folder):
    proto, spec = (folder / "piece_bpe_32k.model").read_bytes(), (folder / "byte_bpe_50k.json").read_text()
    rows = [(i, texts[i]) for i in (0, 1, 6, 11, 11, 11, 13)] + [(11, "another text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    results = [
        repeated_text.remove_repeats(docs), simhash.simhash_groups(docs), sentencepieces.encode_documents(docs, proto, chunk_chars=100),
        token_files.read_token_files(token_files.write_token_files(docs, new_run_dir(spark, "test"), spec, 2)),
        importance.importance_sample(docs, docs, 0.5), licenses.license_scan(docs), quality_rules.quality_rules(docs, proto),
        decontamination.contamination(docs, spark.createDataFrame([("a", "no id")], "item_id string, text string")),
        repeated_lines.drop_repeated_lines(docs), token_counts.token_counts(docs, spec),
        language_model.score_texts(docs, held_out=F.col("doc_id") == 6), periodic_runs.periodic_runs(docs),
    ]
    for result in results:
        assert Counter(r["doc_id"] for r in result.select("doc_id").collect()) == Counter(i for i, _ in rows)


def test_empty_tables(spark, docs, folder):
    none, proto = docs.limit(0), (folder / "piece_bpe_32k.model").read_bytes()
    spec = (folder / "byte_bpe_50k.json").read_text()
    results = [
        repeated_text.remove_repeats(none),
        simhash.simhash_groups(none),
        sentencepieces.encode_documents(none, proto),
        token_files.read_token_files(token_files.write_token_files(none, new_run_dir(spark, "test"), spec, 2)),
        importance.importance_sample(none, none, 0.5),
        licenses.license_scan(none),
        quality_rules.quality_rules(none, proto),
        decontamination.contamination(none, spark.createDataFrame([], "item_id string, text string")),
        repeated_lines.drop_repeated_lines(none),
        token_counts.token_counts(none, spec),
        language_model.score_texts(none, held_out=F.lit(False)),
        periodic_runs.periodic_runs(none),
        conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
