"""Page text, quality, toxicity, benchmarks, sharding and token outputs."""

from __future__ import annotations

import hashlib
import html
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plantline.llm import decontamination, hashing, page_text, piece_sampling, quality, sharding, token_files, toxicity

LABELS = "doc_id long, quality int, toxic int"
PLAIN = "the river was slow and the boats went by while people on the bank talked about the weather".split()


def sentence(rng: random.Random, n: int = 40) -> str:
    return " ".join(rng.choice(PLAIN) for _ in range(n)).capitalize() + "."


def test_word_hashes_follow_the_rules():
    texts = ["Ab  cD\tab", "", None, "x" * 600_000 + " y", "é,È 12_3", " "]
    data, bounds = hashing.text_bytes(pa.array(texts, pa.string()))
    words, ends = hashing.hash_words(data, bounds, hashing.SPACED)
    assert np.diff(ends).tolist() == [3, 0, 0, 2, 2, 0]
    assert words[0] == words[2] != words[1]
    assert np.diff(hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)[1]).tolist() == [3, 0, 0, 2, 4, 0]


def page(body: str) -> str:
    return f'<html><head><title>T</title></head><body><div class="top-menu"><a>Home</a></div>{body}<footer>(c)</footer></body></html>'


def test_main_text(spark):
    story = "<p>First &amp; <b>best</b>\n line<br>goes on<p>Second<p> </p>"
    rows = [
        (1, "http://a.org/1", page(f'<article><h1>Title</h1>{story}<aside>ad</aside></article>')),
        (2, "http://a.org/2", page(f'<div id="content">{story}<section class="comments"><p>Great!</p></section></div>')),
        (3, "http://b.org/", "<script>var a = '<p>';</script><p>" + "Only text " * 20),
        (4, None, None), (5, "x", ""), (5, "x", ""), (6, "http://a.org/3", "<article><p>open <!-- never closed")]
    rows += [(10 + i, f"http://c.org/{i}", f"<div><div class=x1>Always the same words here</div><div><p>{'varying words ' * 9}{i}</p><p>b{i}</p></div></div>")
             for i in range(5)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = page_text.page_texts(df)
    assert found.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "Title\nFirst & best line goes on\nSecond"
    assert texts[2] == "First & best line goes on\nSecond"
    assert texts[3] == ("Only text " * 20).strip()
    assert texts[4] == texts[5] == "" and texts[6] == "open"
    assert texts[12] == "varying words " * 9 + "2\nb2"
    assert found.count() == len(rows)


def test_text_in_several_containers_is_kept():
    few, many = "few words " * 4, "many more words " * 4
    for first, second in (("p", "ul"), ("div", "div"), ('div class="story-intro"', 'div class="story-body"')):
        body = f"<{first}>{few}</{first.split()[0]}><{second}>{many}</{second.split()[0]}>"
        assert page_text.main_text(page(body), ()) == f"{few.strip()}\n{many.strip()}"


def test_template_is_removed_inside_articles(spark):
    def story(i: int) -> str:
        quote = "<p>A line that many quote" if i % 3 else ""
        return f'<article id="post-{"abcdefgh"[i] * 3}"><p>Story {i}{quote}<p>Read our terms<p>End {i}</article>'

    rows = [(i, f"http://a.org/{i}", story(i)) for i in range(8)] + [(10 + i, f"http://copies.org/{i}", story(1)) for i in range(5)]
    texts = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3\nEnd 3"
    assert texts[4] == "Story 4\nA line that many quote\nEnd 4"
    assert texts[12] == "Story 1\nA line that many quote\nRead our terms\nEnd 1"


def test_one_word_does_not_remove_an_article():
    story = "<p>" + "Real text " * 20
    text = ("Real text " * 20).strip()
    for before, after in (
            ('<article><header class="entry-header"><h1>Title</h1></header>', "</article>"), ('<div class="post ad-free"><h1>Title</h1>', "</div>"),
            ('<form id="page"><h1>Title</h1>', '<div class="ad">Buy</div></form>'), ('<main><article class="comments-open"><h1>Title</h1>', "</article></main>")):
        assert page_text.main_text(page(before + story + after), ()) == f"Title\n{text}"
    advert = f'<div class="ad">{story}</div>'
    assert page_text.main_text(page(f"{advert}<article><p>Short</article>"), ()) == "Short"
    assert page_text.main_text(page(f"{advert}<article></article>"), ()) == ""


def site(spark, bodies):
    """The texts of one site's pages."""
    rows = [(i, f"http://site.org/{i}", page(body)) for i, body in enumerate(bodies)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_elements_without_an_end_hide_nothing():
    for mark in ("<svg/>", '<svg class="icon" />', "<title-bar>", "<svg>", "<label>", "<object data=x>", "<math/>", "<select-box></select-box>"):
        assert page_text.main_text(f"<article><p>One {mark} two<p>Three</article>") == "One two\nThree"
    hidden = "<svg><text>a</text></svg><button>b</button><LABEL>c</LABEL ><script>'</p>'</script><select><option>d</select>"
    assert page_text.main_text(f"<article><p>One {hidden} two") == "One two"


def test_reader_comments_go_whatever_their_length(spark):
    for n in (1, 50):
        comments = '<div class="comment"><p>I think so too</p></div>' * n
        for holder in ('section class="comments"', 'div id="disqus_thread"', 'ol class="comment-list"'):
            assert page_text.main_text(page(f"<article><p>Story<{holder}>{comments}</{holder.split()[0]}><p>End</article>")) == "Story\nEnd"


def test_a_hint_needs_the_sites_template(spark):
    section = '<section id="social"><h2>Social life</h2><p>Foxes live in groups.</section>'
    share = '<div class="share"><p>Share {}</div>'
    bodies = [f"<article><p>Story {i}{section if i == 4 else ''}{share.format(i)}<p>End {i}</article>" for i in range(12)]
    texts = site(spark, bodies)
    assert texts[3] == "Story 3\nEnd 3"
    assert texts[4] == "Story 4\nSocial life\nFoxes live in groups.\nEnd 4"


def test_repeated_headings_stay_with_the_text_they_introduce(spark):
    bodies = [f"<article><h2>Summary</h2><p>Fact {i}<h2>Background</h2><h3>Long ago</h3><p>Tale {i}<h2>Terms</h2><p>Use it well</article>"
              for i in range(10)]
    assert site(spark, bodies)[7] == "Summary\nFact 7\nBackground\nLong ago\nTale 7"


def test_classes_nest_into_a_template():
    texts = ["top", "own", "note one", "note two", "more", "bottom", "spread"]
    blocks = [page_text.Block("body", t, "") for t in [*texts[:2], "spread", *texts[2:6], "spread"]]
    classes = {"top": (1, 9), "more": (1, 9), "bottom": (1, 9), "note one": (2, 7), "note two": (2, 7), "spread": (3, 6)}
    template = {page_text.token("body", t): owner for t, owner in classes.items()}
    written = page_text.template_blocks(blocks, template)
    assert [b.text for i, b in enumerate(blocks) if i not in written] == ["own", "spread", "spread"]


def test_pages_of_all_sizes(spark):
    schema = "page_id long, url string, html string"
    long = "<article>" + "".join(f"<p>Line {i}</p><label>" for i in range(60_000))
    found = page_text.page_texts(spark.createDataFrame([(1, "http://a.org", long)], schema)).first()
    assert found.text == "\n".join(f"Line {i}" for i in range(60_000))
    assert page_text.page_texts(spark.createDataFrame([], schema)).collect() == []


def test_texts_of_a_folder_are_their_articles(spark, data_dir):
    """The sample pages hold their text in one article element, so a plain search finds it."""
    rows = page_text.page_texts_at(spark, f"{data_dir}/sf0.01").collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        body = re.search("<article>(.*?)(</article>|$)", pages[r.page_id], re.S)[1]
        blocks = re.split("</?(?:p|h1|ul|li|div)>", re.sub("<br>", " ", body))
        lines = [" ".join(html.unescape(re.sub("</?[a-z][^>]*>", "", block)).split()) for block in blocks]
        assert r.text == "\n".join(line for line in lines if line) and r.n_chars == len(r.text)


def test_quality_on_held_out_texts(spark, docs, odd_docs):
    rng = random.Random(1)
    rows = [(i, sentence(rng) if i % 2 else " ".join(rng.choice(PLAIN).upper() + "!!" for _ in range(30))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2, None) for i, _ in rows] + [(1, 1, 0), (9999, 0, 0), (3, None, None)], LABELS)
    scored = quality.score(docs(rows), quality.train(docs(rows), labels, ~quality.held_out())).select("row.doc_id", "score").collect()
    assert all((r.score >= 0.7) == r.doc_id % 2 for r in scored)
    assert quality.keep_good(docs(rows), labels).columns == docs([]).columns
    assert quality.keep_good(docs(rows), labels.limit(0)).count() == len(rows)
    model = quality.train(odd_docs, labels)
    assert all(0 <= r.score <= 1 for r in quality.score(odd_docs, model).collect())
    assert {r.score for r in quality.score(odd_docs, quality.train(docs([]), labels)).collect()} == {0.5}


def test_quality_learns_from_words(spark, docs):
    # Made-up texts that differ in their words only, not in how they are written.
    rng = random.Random(4)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(60)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=40)) + ".") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, None) for i, _ in rows], LABELS)
    model = quality.train(docs(rows), labels, ~quality.held_out())
    scored = quality.score(docs(rows).filter(quality.held_out()), model).select("row.doc_id", "score").collect()
    assert scored and all((r.score >= 0.7) == r.doc_id % 2 for r in scored)


def test_toxic_spans(spark, docs, odd_docs):
    # Made-up stand-ins for insults.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = sentence(rng).split()
        if i % 4 == 0:
            words[7] = rng.choice(["grumblefoo", "snarkbar"])
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, None, int(i % 4 == 0)) for i, _ in rows], LABELS)
    model = toxicity.train(docs(rows), labels, ~toxicity.held_out())
    for r in toxicity.tag(docs(rows), model).collect():
        assert (r.score >= 0.7) == (r.row.doc_id % 4 == 0)
        assert [s.word for s in r.spans] == ([7] if r.row.doc_id % 4 == 0 else [])
        assert all(r.row.text[s.byte:].startswith(("grumblefoo", "snarkbar")) for s in r.spans)
    assert all(0 <= r.score <= 1 for r in toxicity.tag(odd_docs, model).collect())
    assert all(r.score < 0.5 for r in toxicity.tag(odd_docs, toxicity.train(docs([]), labels)).collect())


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    model = toxicity.TagField(np.arange(1, 4, dtype=np.uint64), rng.normal(size=3), -0.4, rng.normal(size=3))
    words = rng.integers(0, 4, 12).astype(np.uint64)
    bounds = np.array([0, 5, 5, 6, 12])
    found = model.marginals(model.places(words), bounds)
    steps = np.array([[0, model.steps[0]], [model.steps[1], model.steps[2]]])
    own = np.log(model.odds(model.places(words)))
    for a, b in itertools.pairwise(bounds):
        total, hot = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(np.dot(tags, own[a:b]) + sum(steps[s, t] for s, t in itertools.pairwise(tags)))
            total += weight
            hot += weight * np.array(tags)
        assert np.allclose(found[a:b], hot / total)


def test_benchmark_hits_match_brute_force(spark, docs, odd_docs):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 4, 12, 13, 14, 40])))) for i in range(30)]
    items += [(99, None), (98, "..."), (97, items[0][1]), (None, "w1 w2 w3")]
    rows = []
    for i in range(60):
        words = " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))).split()
        quoted = items[rng.randrange(30)][1].upper().split()
        at = rng.randrange(len(quoted))
        rows.append((i, ", ".join(words + quoted[at:] + quoted[:at])))
    benchmark = spark.createDataFrame([(*r, "clash") for r in items], "item_id long, text string, items string")
    rows.append((60, rows[3][1]))
    hits = decontamination.benchmark_hits(docs(rows), benchmark).collect()
    judged = {r.doc_id: r for r in decontamination.contamination(docs(rows), benchmark).collect()}
    assert len(hits) == len(judged) == len(rows)
    for r in hits:
        words = dict(rows)[r.doc_id].lower().replace(",", "").split()
        hit, found = set(), set()
        for item, text in items:
            own = (text or "").replace(".", "").split()
            n = min(13, len(own))
            for k, j in itertools.product(range(len(own) - n + 1 if n and item is not None else 0), range(len(words) - n + 1)):
                if own[k:k + n] == words[j:j + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
        assert (r.n_words, r.items or []) == (len(words), sorted(found))
        assert {w for h in r.hits or () for w in range(h["at"], h["at"] + h.length)} == hit
        assert (judged[r.doc_id].n_hit, judged[r.doc_id].contaminated) == (len(hit), bool(hit) and 20 * len(hit) >= len(words))
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs(rows), benchmark).collect()}
    assert kept == {i for i, r in judged.items() if not r.contaminated}
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.contamination(docs(rows), benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_contamination_of_a_folder(spark, data_dir):
    """Against a plain search for the text of every window."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").collect():
        own = words(r.text)
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(r.item_id)
    texts = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    found = decontamination.contamination_at(spark, f"{data_dir}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        own, hit, items = texts[r.doc_id], set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if (found_in := windows.get(tuple(own[i:i + n]))):
                    hit.update(range(i, i + n))
                    items |= found_in
        names = ",".join(sorted(map(str, items)))
        assert tuple(r)[1:] == (len(own), len(hit), len(items), hashlib.sha256(names.encode()).hexdigest(), 20 * len(hit) >= len(own) and bool(hit))


def test_shards_follow_the_mixture(docs, odd_docs):
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 7}") for i in range(1003)]
    found = sharding.interleaved_shards(docs(rows), 4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) and len(v) in (250, 251) for v in slots.values())
    by_source = Counter((r.source, r.shard) for r in found)
    for source in {r.source for r in found}:
        counts = [by_source[source, s] for s in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(odd_docs).count() == odd_docs.count()
    assert sharding.interleaved_shards(docs([])).count() == 0


def test_small_sources_are_in_every_shard(docs):
    rows = [(i, "text", "big") for i in range(1000)] + [(1000 + i, "text", f"small{i}") for i in range(1000)] + [
        (2000 + i, "text", f"pair{i // 2}") for i in range(400)]
    found = Counter((r.source[:4], r.shard) for r in sharding.interleaved_shards(docs(rows)).collect())
    for kind, whole in (("big", 1000), ("smal", 1000), ("pair", 400)):
        assert all(abs(found[kind, s] - whole / 8) <= 0.04 * whole / 8 + 3 for s in range(8)), kind


def test_shard_rows_of_a_folder(spark, data_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    found = sharding.shards_at(spark, f"{data_dir}/odd").collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(found) == len(texts) and {(r.law, r.grown_shard) for r in found} == {("rows", None)}
    assert sorted((r.shard, r.slot) for r in found) == [(s, slot) for s in range(8) for slot in range(len(texts) // 8 + (s < len(texts) % 8))]


TEXTS = ["a  b", " lead", "trail ", "I'm we've", "déjà vu  x", "日本 語", "\n\n x", "x▁y", "a\x00b", "<|endoftext|> b", "one two " * 500]


def test_token_files(spark, docs, odd_docs, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = list(enumerate([*TEXTS, None, ""]))
    files = token_files.write_token_files(docs(rows[::-1]), f"file://{tmp_path}/t", path, length=64)
    ids = []
    for file in files.orderBy("part").collect():
        with pa.memory_map(file.path.removeprefix("file://")) as source:
            table = pa.ipc.open_file(source).read_all()
            assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
            real = np.array([x for row in table["mask"].to_pylist() for x in row])
            ids += np.array(table["input_ids"].to_pylist()).ravel()[real].tolist()
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(text or "", add_special_tokens=False).ids + [0] for _, text in rows]
    assert ids == [i for own in expected for i in own]
    back = token_files.read_token_files(files).orderBy("doc_id").collect()
    assert [r.n_tokens for r in back] == [len(own) for own in expected]
    assert [r.start for r in back] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    for df in (odd_docs, docs([])):
        written = token_files.write_token_files(df, f"file://{tmp_path}/odd", path)
        assert token_files.read_token_files(written).count() == df.count()


def test_pieces_are_lossless_and_reproducible(docs, odd_docs, tokenizers):
    path = piece_sampling.model_path(tokenizers)
    rows = docs(list(enumerate(TEXTS)))
    found = {r.row.doc_id: r for r in piece_sampling.encode_pieces(rows, path).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(r.lossless and model.decode(r.ids) == r.row.text for r in found.values())
    again = piece_sampling.encode_pieces(rows.repartition(5), path).collect()
    assert all(r.ids == found[r.row.doc_id].ids for r in again)
    other = piece_sampling.encode_pieces(rows, path, seed=2).collect()
    assert any(r.ids != found[r.row.doc_id].ids for r in other)
    decoded = piece_sampling.decode_pieces(piece_sampling.encode_pieces(odd_docs, path), path)
    assert all(r.lossless and r.decoded == (r.row.text or "") for r in decoded.collect())
    assert piece_sampling.encode_pieces(docs([]), path).count() == 0


def test_segmentations_have_the_right_frequencies(tokenizers):
    words = piece_sampling.vocabulary(piece_sampling.model_path(tokenizers), 0.3)
    n, text = 20_000, b" hello"
    data, bounds = hashing.text_bytes(pa.array(["hello"] * n))
    ids, ends = piece_sampling.encode(words, data, bounds, hashing.mix(np.arange(n, dtype=np.uint64)))
    found = Counter(tuple(ids[a:b].tolist()) for a, b in itertools.pairwise(ends))
    ids_of = {p: i for i, p in enumerate(words.pieces) if p and words.weights[i] != piece_sampling.BYTE_WEIGHT}
    chances = {}
    for k in range(len(text)):
        for cuts in itertools.combinations(range(1, len(text)), k):
            parts = [text[a:b] for a, b in itertools.pairwise((0, *cuts, len(text)))]
            if all(p in ids_of for p in parts):
                own = tuple(ids_of[p] for p in parts)
                chances[own] = np.exp(words.weights[list(own)].sum())
    total = sum(chances.values())
    assert set(found) <= set(chances)
    assert all(abs(found[own] / n - c / total) < 0.02 for own, c in chances.items())
