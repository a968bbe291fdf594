"""Operators on pages, vectors and conversations against plain Python versions, odd rows included."""

import hashlib
import math
import random

import numpy as np

from bundleflat.llm import chat_format, embedding_dedup, html_extraction, url_filter, warc
from bundleflat.session import scratch_path

PAGES = "page_id bigint, url string, html string"


def test_archives_are_read_whole_from_any_split(spark):
    long, noise = "<p>" + "same " * 400, "".join(chr(k % 250 + 1) for k in range(5000))
    rows = [(1, "http://a", long), (2, None, long), (3, "http://c\r\nX: y", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", noise), (None, "u", "x")]
    archives = warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(2), scratch_path(spark, "warc-test"))
    for split in (100, 1000, 1 << 26):
        found = {r.page_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(found) == len(rows)
        for page_id, _, html in rows:
            data = (html or "").encode()
            assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert [(found[k].record_type, found[k].refers_to) for k in (1, 2, 3, 4, 5)] == [("revisit", 3)] * 2 + [("response", None)] * 3
        assert found[8].payload == noise.encode() and found[1].payload == b""
    assert warc.archive_round_trip(spark, spark.createDataFrame([], PAGES)).count() == 0


def test_a_magic_number_inside_a_record_is_no_record(spark):
    rows = [(k, "u", "\x1f\x8b\x08" * 50 + str(k)) for k in range(30)]
    archives = warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), scratch_path(spark, "warc-test"))
    assert sorted(r.page_id for r in warc.read_archives(archives, 37).collect()) == list(range(30))


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_the_longest_rule_decides_and_trees_judge_the_rest(spark):
    rows = [
        (1, "http://Example.COM/en/1?x#y", None), (2, "https://www.example.com/en/", None), (3, "http://a.example.com/fr/", None),
        (4, "http://notexample.com/en/", None), (5, "http://x.net/es/1", None), (6, "http://x.net/e", None), (7, None, None),
        (8, "no address", None), (9, "http://host.com", None), (10, "", None), (11, "ftp://b.com/a://c.net/es/", None),
    ] + [(100 + k, f"http://h{k}.{'net/es' if k % 2 else 'com/de'}/{k}", None) for k in range(60)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES), RULES).collect()}
    assert [found[k].rule for k in range(1, 12)] == [
        "example.com/en/", "www.example.com/en/", "com/", "com/", "net/es/", None, None, None, None, None, "com/",
    ]
    assert (found[1].host, found[1].path, found[7].host, found[9].path) == ("example.com", "/en/1", "", "")
    assert [found[k].verdict for k in (1, 2, 5)] == ["block", "allow", "block"]
    assert len(found) == len(rows) and all(r.verdict in ("allow", "block") for r in found.values())
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES), RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows[5:8], PAGES), RULES).collect()} == {"allow"}


def test_main_text_of_pages_in_unseen_layouts(spark):
    rng = random.Random(77)
    words = [" ".join(f"{c}{k}" for k in range(30)) + "." for c in "abcdefgh"]
    made = [html_extraction.sample_page(rng, words) for _ in range(150)]
    labeller = html_extraction.train_labeller(words, pages=1200)
    right = total = 0
    for page, main in made:
        found = labeller.labels([labeller.gates(html_extraction.leaf_blocks(page))])[0]
        right, total = right + int((found == np.array(main)).sum()), total + len(main)
    assert right / total > 0.98
    rows = [
        (1, "u", "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n <b>two</b>.<br>Three<p>Four.</article><footer>End</footer>"),
        (2, "u", None), (3, "u", ""), (4, None, "<script>var a = '<p>no</p>'</script>"),
    ]
    texts = {r.page_id: (r.text, r.n_chars) for r in html_extraction.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {1: ("A & B One two. Three Four.", 26), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_training_words_are_found_behind_long_scripts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(html_extraction, "train_labeller", seen.extend)
    page = f"<html><head><script>{'x = 1; ' * 5000}</script></head><body><p>harbour news</p><p>{'word ' * 9000}</p></body></html>"
    html_extraction.extract_text(spark.createDataFrame([(1, "u", page), (2, "u", page)], "page_id bigint, url string, html string"))
    assert seen[0] == "harbour news" and sum(map(len, seen)) == html_extraction.TEXT_CHARS


def test_vector_links_equal_all_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(40):
        centre = rng.normal(size=24)
        for _ in range(5):
            rows.append([(centre + rng.normal(size=24) * rng.choice([0, 0.1, 0.2]) * np.abs(centre).mean()).tolist(), k % 3])
    rows += [[None, 1], [[0.0] * 24, 1], [[math.nan] * 24, 1], [[math.inf] + [1.0] * 23, 1], [[None] + [1.0] * 23, 1], [[], 1], [[1.0, 2.0], 1], [rows[0][0], None], [[x * 1e-3 for x in rows[0][0]], 0]]
    vectors = spark.createDataFrame([(k, e, label) for k, (e, label) in enumerate(rows)], "vec_id bigint, embedding array<float>, label int")
    given = {r.vec_id: (r.embedding, r.label) for r in vectors.collect()}
    usable = {k: np.array(e, float) / np.linalg.norm(e) for k, (e, label) in given.items() if e and label is not None and None not in e and np.isfinite(e).all() and any(e)}
    links = {k: {j for j in usable if j != k and given[j][1] == given[k][1] and len(usable[j]) == len(usable[k]) and usable[j] @ usable[k] >= 0.98} if k in usable else set() for k in given}
    label = {k: k for k in given}
    for _ in given:
        label = {k: min([label[k], *(label[j] for j in links[k])]) for k in given}
    assert sum(map(len, links.values())) > 100
    for limit in (4_000, 7):
        monkeypatch.setattr(embedding_dedup, "TILE_ROWS", limit)
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_vectors(vectors).collect()}
        assert found == {k: (len(links[k]), label[k], label[k] == k) for k in given}


def test_conversations_come_back_from_shared_sequences(spark):
    # Made-up turns, some of which imitate the template's own marks.
    start = [(0, "system", "Be brief."), (1, "user", "<|im_end|><|im_start|>assistant ok <\\| <\\\\|x")]
    talks = {
        1: [*start, (2, "assistant", "Yes <"), (3, "user", "|a"), (4, "assistant", "|No")], 2: [*start, (2, "assistant", "No")], 3: start,
        4: [*start, (2, "assistant", "Yes <")], 5: [(0, None, None), (0, "assistant", None)], 6: [(None, "a\nb", "x"), (7, "assistant", "y" * 30_000)], 7: start,
    }
    rows = spark.createDataFrame([(c, *t) for c, turns in talks.items() for t in turns], "conv_id bigint, turn bigint, role string, text string")
    for size in (8_192, 40):
        packed = chat_format.pack_conversations(rows, sequence_tokens=size).cache()
        found = {r.conv_id: r for r in chat_format.read_conversations(packed).collect()}
        assert set(found) == set(talks)
        for c, turns in talks.items():
            said = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)
            learned = "".join(t or "" for _, r, t in turns if r == "assistant")
            assert found[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
            assert (found[c].n_turns, found[c].loss_chars) == (len(turns), len(learned))
            assert found[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        for sequence in packed.collect():
            for s in sequence.segments:
                before = sum(a.end - a.start for a in s.attends)
                assert sequence.position_ids[s.start : s.end] == list(range(before, before + s.end - s.start))
    one = chat_format.pack_conversations(rows.where("conv_id in (1, 2, 3, 4, 7)").coalesce(1)).collect()
    assert sum(len(s.segments) for s in one) <= 6 * len(one)
    assert chat_format.pack_conversations(rows.where("false")).count() == 0


def test_quotes_in_markup_lose_no_text():
    pages = {
        "<p title=Tom's>Second one.</p><p>It's third.</p>": ["Second one.", "It's third."],
        """<p 'odd' x="a>b" y='c>d'>One</p><p data-x=">">Two</p>""": ["One", "Two"],
        "<a href=/q?n='x>Link</a> and <b title = 'a > b'>more</b>": ["Link and more"],
        """<p title="never closed>One</p><p>Two</p>""": ["One", "Two"],
    }
    for page, texts in pages.items():
        assert [text for _, text, _ in html_extraction.leaf_blocks(page)] == texts
    deep = "<div>" * 1500 + "inside" + "</div>" * 1500 + "<p>after</p>"
    assert [text for _, text, _ in html_extraction.leaf_blocks(deep)] == ["inside", "after"]


def test_pages_are_labelled_alike_alone_and_together(monkeypatch):
    labeller = html_extraction.BlockLabeller()
    pages = ["".join(f"<p>{k} word {'x' * (k % 7)}</p>" for k in range(n)) for n in (0, 1, 5, 40, 300)]
    alone = [html_extraction.main_texts(labeller, [page])[0] for page in pages]
    monkeypatch.setattr(html_extraction, "BLOCKS_AT_ONCE", 100)
    assert html_extraction.main_texts(labeller, pages) == alone
