"""Corpus operators against brute force, round trips and held-out cases, on small rows built here."""

import hashlib
import itertools
import os
import random
import re
import zlib

import pyarrow as pa
import pytest

from strata.llm import archive, components, decontamination, embeddings, languages, mixing, near_duplicates, resharding, secrets, tokens, toxicity
from strata.session import run_dir

LONG = " ".join(f"w{i}" for i in range(30_000))
DOCS = "doc_id long, text string, source string, id long, size string"


def documents(spark, texts, source="s"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, -i, "x") for i, t in enumerate(texts)], DOCS)


def edited(text, rate, rng):
    return " ".join(w if rng.random() > rate else f"e{rng.randrange(999)}" for w in text.split(" "))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)} | {7: 7}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(f"v{rng.randrange(5000)}" for _ in range(120)) for _ in range(6)]
    texts = [edited(t, rate, rng) for t in base for rate in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05)]
    texts += [None, "", " \n", "one two", "One  TWO", "one", "a b c d e", LONG, LONG + " end"]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(60)}"
    items = [" ".join(word() for _ in range(n)) for n in (10, 14, 30, 9, 3)] + [None, "...", "Été, ÉTÉ"]
    texts = [" ".join(word() for _ in range(40)) for _ in range(20)]
    texts += [f"{texts[i]} {items[i % 5].upper()}! {texts[i + 1]}" for i in range(10)] + [items[1][:30], None, "", "été ÉTÉ", LONG + " " + items[2]]
    bench = spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    rows = decontamination.contamination(documents(spark, texts), bench).collect()

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, item in enumerate(map(split, items)):
        size = min(10, len(item))
        for a in range(len(item) - size + 1 if size else 0):
            windows.setdefault(tuple(item[a : a + size]), set()).add(str(i * 7))
    expected = {}
    for i, own in enumerate(map(split, texts)):
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(own) - size + 1):
                if (key := tuple(own[a : a + size])) in windows:
                    hit.update(range(a, a + size))
                    found |= windows[key]
        expected[i] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("x" * rng.randrange(1, 40)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)] + [(9000, None, "a"), (9001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert found and sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect())
    source = {r[0]: r[2] for r in rows}
    total = sum(r["size"] for r in found)
    by_source = {s: [r for r in found if source[r.doc_id] == s] for s in set(source.values())}
    assert abs(sum(part[0].target for part in by_source.values()) - total) < 1e-6 * total
    for s, part in by_source.items():
        assert part[0].target <= 3 * part[0].source_size + 1e-6
        assert abs(sum(r.taken for r in part) - part[0].target) <= 80
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_reshard_moves_the_least_and_fills_evenly(spark, tmp_path):
    texts = [f"text {i} " + "y" * (i * 37 % 400) for i in range(4000)] + ["copy"] * 900 + [None, ""]
    docs = documents(spark, texts)
    rows = resharding.reshard(docs).collect()
    size = lambda t: len((t or "").encode()) + 8
    assert all(r["size"] == size(texts[r.doc_id]) and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    shards = {s: [r for r in rows if r.shard == s] for s in range(24)}
    fill = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(rows) == len(texts) and max(fill) - min(fill) < 0.02 * sum(fill) / 24
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    capacity = sum(fill) / 24
    surplus = sum(max(0, sum(r["size"] for r in rows if r.old_shard == s) - capacity) for s in range(16))
    assert sum(r["size"] for r in rows if r.shard != r.old_shard) <= surplus + 16 * 500
    whole = resharding.reshard(docs, whole_rows=True)
    assert whole.columns == [*docs.columns, "shard", "slot"] and whole.count() == len(texts)
    written = resharding.rewrite_shards(docs, resharding.reshard(docs), str(tmp_path / "new"))
    assert spark.read.parquet(str(tmp_path / "new")).count() == sum(len(shards[s]) for s in written)
    assert resharding.reshard(docs.limit(0)).count() == 0


def test_moved_documents_are_stored_in_their_shards(spark, tmp_path):
    texts = [f"text {i} " + "y" * (i * 37 % 400) for i in range(3000)] + ["copy"] * 300 + [None, ""]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    placed = resharding.document_shards(spark, str(tmp_path))
    rows = {r.doc_id: r for r in placed.collect()}
    assert len(rows) == placed.count() == len(texts)
    files = {int(re.search(r"/shard=(\d+)/", f)[1]): os.path.dirname(f) for f in placed.inputFiles()}
    assert sorted(files) == list(range(24))
    for shard, folder in files.items():
        stored = {r.slot: r for r in spark.read.parquet(folder).collect()}
        assert sorted(stored) == list(range(len(stored)))
        assert all(r.text == texts[r.doc_id] and (rows[r.doc_id].shard, rows[r.doc_id].slot) == (shard, slot) for slot, r in stored.items())
    assert all(r["size"] == len((texts[i] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((texts[i] or "").encode()) for i, r in rows.items())


def test_documents_of_untouched_shards_stay_in_the_result(spark, tmp_path):
    documents(spark, ["one", "two", None]).write.parquet(str(tmp_path / "documents.parquet"))
    for shards, old_shards in ((24, 16), (1, 1)):
        assert sorted(r.doc_id for r in resharding.document_shards(spark, str(tmp_path), shards, old_shards).collect()) == [0, 1, 2]


def test_languages_of_plain_and_mixed_texts(spark):
    words = {"en": "the house and with other things from that".split(), "de": "der das nicht auch eine schöne größe über".split(), "ru": "это дом который очень хорошо был".split()}
    rng = random.Random(2)
    say = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(list(words) * 30)] + [(900, "ignored", None), (901, None, "en")]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [say("en", 8), say("ru", 1), say("de", 20) + ". " + say("en", 60), None, "", "12 %", "漢字", LONG]
    found = {r.doc_id: r for r in languages.label_languages(documents(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "ru", "en", "und", "und", "und"]
    assert [s.lang for s in found[2].spans] == ["de", "en"] and abs(found[2].spans[1].word - 20) <= 1
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].spans == []
    assert languages.label_languages(documents(spark, ["a"]), languages.train(documents(spark, ["a"]).selectExpr("doc_id", "text", "CAST(NULL AS string) lang"))).first().lang_pred == "und"


def test_embedding_links_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 16))
    vectors = [(centres[i % 8] + rng.standard_normal(16) * (0.05 if i % 3 else 0.3)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 700 + [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, i % 2 if i != 5 else None, "x") for i, v in enumerate(vectors)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")).collect()
    full = np.array(vectors[:1000])
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    tag = np.array([r[2] if r[2] is not None else -1 for r in rows[:1000]])
    near = (full @ full.T >= 0.93) & (tag[:, None] == tag) & (tag >= 0)
    np.fill_diagonal(near, False)
    label = np.arange(1000)
    while True:
        new = np.minimum(label, np.where(near, label, 10**6).min(axis=1))
        if (new == label).all():
            break
        label = new
    expected = {i: (int(near[i].sum()), int(label[i])) for i in range(1000)} | {i: (0, i) for i in range(1000, len(rows))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_archive_of_odd_pages(spark):
    # Made-up pages: no id, and a separator in an address that imitates a header line.
    html = "x" * 200
    rows = [(1, "a\u2028WARC-Refers-To: <urn:page:77>\u2028b", html), (None, "b", html), (3, "c\u0085d", html), (None, None, None)]
    path = run_dir(spark, "archive-odd")
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {(r.page_id, r.url): (r.record_type, r.refers_to) for r in archive.read_archive(spark, path).collect()}
    assert found == {(1, rows[0][1]): ("response", None), (None, "b"): ("response", None), (3, "c\u0085d"): ("revisit", "1"), (None, ""): ("response", None)}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    archive.write_archive(empty, path + "-empty")
    assert archive.read_archive(spark, path + "-empty").collect() == []


def test_archive_gives_back_every_record(spark):
    html = ["<p>é</p>" * 40, "<p>é</p>" * 40, "short", "short", None, "", "<b>" + "z" * 200, "<p>é</p>" * 40]
    pages = spark.createDataFrame([(9 - i, f"http://a.test/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = run_dir(spark, "archive-test")
    archive.write_archive(pages, path)
    assert spark.read.parquet(f"{path}/payloads").count() == len({h or "" for h in html})
    rows = {r.page_id: r for r in archive.read_archive(spark, path).collect()}
    for i, h in enumerate(html):
        r, payload = rows[9 - i], (h or "").encode()
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (payload, len(payload), hashlib.sha256(payload).hexdigest())
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(rest) == int(fields[b"Content-Length"]) + 4 and rest.endswith(b"\r\n\r\n") and b"X" not in fields
        assert (payload in rest) == (r.record_type == "response")
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {9: "2", 8: "2"}


def test_secrets_in_known_forms_and_random_strings(spark):
    rng = random.Random(8)
    key = lambda n, letters="ABCDEFabcdefghijKLMNOPqrstuvwxyz0123456789": "".join(rng.choice(letters) for _ in range(n))
    # All credentials here are random strings made up for the test.
    samples = [(key(30), True) for _ in range(400)] + [(w, False) for w in "configuration_manager response_handler internationalization get_user_by_name".split() * 50]
    ratios = secrets.train(spark.createDataFrame(samples, "string string, random boolean"))
    odd = key(32)
    texts = [f'é API_key = "{key(12)}" and token: short', f"x AKIA{key(16, 'ABCXYZ0189')} {key(40, '0123456789abcdef')}", f"see {odd} now", "international_configuration_manager", None, "", "token: secret : abcdefghij", "password=12345678 " * 500]
    found = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts), ratios).collect()}
    forms = [(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    for i, text in enumerate(texts):
        expected = sorted((m.start(), kind, m.end()) for kind, (form, fits) in enumerate(forms) for m in re.finditer(form, text or "") if fits(m))
        assert [tuple(s) for s in found[i].known] == expected
    assert [tuple(s) for s in found[2].spans] == [(4, 3, 4 + len(odd))] and found[3].spans == []


def test_many_secrets_in_one_text_take_seconds(spark):
    # Made-up credentials, and made-up random strings beside and inside them.
    ratios = [1.0] * 128 * 128
    part = "password=12345678 Zk3vQ9xLr7TmW2pYb8Nd token: Zk3vQ9xLr7TmW2pYb8NdAKIA0123456789AB é "
    text = part * 50_000 + "q7" * 100_000
    found = secrets.find_secrets(documents(spark, [text]), ratios).select("known", "spans").toArrow().to_pylist()[0]
    each = [(0, 0, 17), (18, 3, 38), (39, 0, 82), (66, 1, 82)]
    assert part.index("AKIA") == 66 and len(part) == 85
    expected = [(n * 85 + start, kind, n * 85 + stop) for n in range(50_000) for start, kind, stop in each]
    spans = lambda name: [(s["start"], s["kind"], s["stop"]) for s in found[name]]
    assert spans("known") == [s for s in expected if s[1] != 3]
    assert spans("spans") == [*expected, (50_000 * 85, 3, len(text))]


def test_toxicity_tolerates_changed_insults(spark):
    rng = random.Random(6)
    plain = lambda: [rng.choice("morning river table window garden letter music story paper winter".split()) for _ in range(25)]
    rows = [(i, " ".join(plain() + ([rng.choice(["blockhead", "numbskull"])] if i % 4 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "CAST(doc_id % 4 = 0 AS int) toxic"))
    texts = ["you BLOCKHEAD!", "such a block-head", "a bloockhead again", "b l o c k h e a d", " ".join(plain()), None, "", LONG]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts), model).collect()}
    assert all(found[i] >= 0.5 for i in range(4)) and all(found[i] < 0.5 for i in range(4, 8))
    untrained = toxicity.train(docs, docs.selectExpr("doc_id", "CAST(NULL AS int) toxic"))
    assert toxicity.score_toxicity(docs, untrained).where("score >= 0.5").count() == 0


def test_every_insult_of_the_labelled_texts_counts(spark):
    # Insults made up for this test.
    insults = [f"{a}{b}wump" for a in ("bra", "clo", "dri", "flu", "gre") for b in "dfgknt"]
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice("morning river table window garden letter music story paper winter".split()) for _ in range(6))
    docs = documents(spark, [f"{plain()} {insults[i // 2 % 30] if i % 2 else ''} {plain()}" for i in range(3600)])
    model = toxicity.train(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) toxic"))
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(documents(spark, [f"such a {x}" for x in insults] + ["such a morning"]), model).collect()}
    assert found == {i: i < 30 for i in range(31)}


def test_words_of_a_copied_toxic_text_are_no_landmarks(spark):
    # Texts made up for this test: one toxic text comes sixty times.
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice("morning river table window garden letter music story paper winter".split()) for _ in range(20))
    texts = ["you blockhead of the unusual harbour near zanzibar"] * 60 + [f"{plain()} blockhead {plain()}" for _ in range(100)] + [plain() for _ in range(700)]
    model = toxicity.train(documents(spark, texts), spark.createDataFrame([(i, int(i < 160)) for i in range(860)], "doc_id long, toxic int"))
    assert b"blockhead" in model.landmarks and not {b"unusual", b"harbour", b"zanzibar"} & set(model.landmarks)


def test_insults_broken_by_spaces_are_found():
    # Texts made up for this test.
    texts = pa.array(["you block head", "you are b l o c k h e a d", "a new text", "block", "head of the table", "you blo ck head"])
    found = toxicity.text_features(texts, (b"blockhead",))[:, 0]
    assert found[0] > 0.99 and found[1] > 0.99 and max(found[2:5]) < 0.8 and found[5] > 0.99


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("no tokenizer files")
    known = tokens.read_vocabulary(path)
    # Single bytes stand for unknown characters only, so they must never win.
    pieces = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", -1e9) for b in range(256)] + list(known.pieces.items())
    whole = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    texts = ["Hello  world ", "  naïve\ncafé 漢字 🙂🙂", "a", "", None, " ", "x" * 3000, LONG, "the the The"]
    found = {r.doc_id: r.n_tokens for r in tokens.count_tokens(documents(spark, texts), known).collect()}
    assert found == {i: len(whole.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}
    tie = tokens.Counter(tokens.Vocabulary({"a": -1.0, "aa": -2.0, "b": -1.0}, False))
    assert (tie.count("aa"), tie.count("azzb")) == (1, 3)
