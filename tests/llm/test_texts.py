"""Text operators against plain versions of their definitions, on small rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dispatchscope.llm import archives, bytepairs, fingerprints, languages, maintext, mixing, passages, repetition, similar, tokencounts, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, near copies, shared passages, repeats, and odd ones."""
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("aeinorstlé", k=rng.randint(2, 8))) for _ in range(n))
    texts = [prose(rng.randint(1, 150)) for _ in range(25)]
    base, passage = prose(120), prose(70)
    for i in range(12):
        edited = base.split()
        edited[i * 9] = "changed"
        texts.append(" ".join(edited))
    texts += [f"{prose(20)}\n{passage}\n{prose(30)}" for _ in range(4)]
    texts += [base, base, texts[3], texts[3], "ab " * 300, "a" * 900, "same line here\n" * 9, "", None, " \n\t ", "x", "漢字 😀 # $ %", "\x00é́ 　 z\n"]
    out = [(i, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, "extra") for i, t in enumerate(texts)]
    return out + [out[3], (7, "another text for a repeated id", None, None, None), (None, "no id here", "en", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def multiset(rows):
    return Counter(map(repr, rows))


def words(text):
    return (text or "").encode().split()


def test_mix_meets_each_sources_target(docs, rows):
    got = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    assert multiset((r.doc_id, r.size, r.source_size) for r in got) == multiset((r[0], len(words(r[1])), sizes[r[3]]) for r in rows)
    assert math.isclose(sum({r.source: r.target for r in got}.values()), sum(sizes.values()))
    for source, total in sizes.items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target <= 3 * total + 1e-6
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 20
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in mine)
    assert multiset(got) == multiset(mixing.mix_sources(docs.repartition(5)).collect())


def test_token_counts_match_greedy_search(docs, rows):
    known = vocabulary.tokens_by_rank(vocabulary.read_ranks())

    def pieces(word):
        n = at = 0
        while at < len(word):
            at = next(end for end in range(len(word), at, -1) if word[at:end] in known)
            n += 1
        return n

    got = tokencounts.count_tokens(docs).collect()
    assert multiset(map(tuple, got)) == multiset((r[0], len(words(r[1])), sum(pieces(b" " + w) for w in words(r[1]))) for r in rows)
    assert tokencounts.LongestMatch([b"ab", b"abcd", b"c"]).count(b"abce") == 1  # it can't be spelled
    assert tokencounts.LongestMatch([b"ab", b"abcd", b"c"]).count(b"abcc") == 3


def test_fingerprints_follow_the_next_document(docs, rows):
    own = [r for r in rows if r[0] is not None]
    texts = [(r[0], r[1] or "") for r in sorted(own, key=lambda r: (-r[0], r[1] or ""))] + [(None, "no id here")]
    got = fingerprints.edit_resistance(docs).collect()
    want = []
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        want.append((i, len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    assert multiset((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == multiset(want)
    prints = {}
    for r in fingerprints.fingerprints(docs).join(docs.select("doc_id", "text"), "doc_id").where("doc_id not in (3, 7)").collect():
        assert prints.setdefault(r.text or "", r.fingerprint) == r.fingerprint
    long = [r for r in got if r.n_chars > 500 and r.doc_id < 25]
    assert long and all(0.3 < r.near_edited < 0.7 and r.near_next < 0.1 for r in long)


def test_encoding_matches_the_public_library_and_decodes(docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = vocabulary.tokens_by_rank(vocabulary.read_ranks())
    public = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bytepairs.decode_ids(bytepairs.encode_texts(docs).withColumn("same", F.col("ids"))).collect()
    assert multiset((r.doc_id, r.same, bytes(r.decoded)) for r in got) == multiset((r[0], public.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows)


def test_similar_texts_match_all_pairs(docs, rows):
    sets = []
    for r in rows:
        w = words(r[1])
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    link = lambda i, j: (rows[i][1] or "") == (rows[j][1] or "") or bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    links = [[j for j in range(len(rows)) if j != i and link(i, j)] for i in range(len(rows))]
    least = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least.append(min((rows[j][0] for j in seen if rows[j][0] is not None), default=None))
    got = similar.similar_texts(docs).collect()
    assert multiset((r.doc_id, r.class_id, r.n_links) for r in got) == multiset((r[0], c, len(x)) for r, c, x in zip(rows, least, links, strict=True))


def test_languages_of_held_out_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    code = languages.learn_languages(table.where("doc_id % 3 > 0"))
    tried = languages.predict_languages(table.where("doc_id % 3 = 0"), code, carry=("lang", "text"))
    assert tried.where("lang = lang_pred").count() >= 0.95 * tried.count()
    assert tried.where("not ambiguous and score > 0.8").count() >= 0.95 * tried.where("length(text) > 200").count()
    odd = spark.createDataFrame([(None,), ("",), ("12 $ \n",), ("x",)], "text string").withColumn("doc_id", F.lit(1))
    assert [r.lang_pred == "und" for r in languages.predict_languages(odd, code).collect()] == [True, True, True, False]


def test_texts_in_two_languages_are_ambiguous(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 1000 and lang is not null")
    code = languages.learn_languages(table)
    texts = {}
    for r in table.orderBy("doc_id").collect():
        texts.setdefault(r.lang, []).append(r.text[:1000])
    names = sorted(texts)
    both = [(f"{a} {b}",) for x in names for y in names if x < y for a, b in zip(texts[x][:5], texts[y][:5], strict=False)]
    alone = [(a,) for x in names for a in texts[x][:10]]
    found = lambda rows: [r.ambiguous for r in languages.predict_languages(spark.createDataFrame(rows, "text string"), code, carry=()).collect()]
    assert sum(found(both)) >= 0.6 * len(both) and sum(found(alone)) <= 0.05 * len(alone)


def test_repetition_measures_match_their_definitions(docs, rows):
    want = []
    for doc_id, text, *_ in rows:
        text, w = text or "", words(text)
        lines = [x for x in text.split("\n") if words(x)]
        grams = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        often = Counter(grams)
        inside = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 8)}
        n = len(w)
        want.append((doc_id, n, sum(len(x.decode()) for x in w), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside), n < 20 or 100 * len(inside) > 30 * n))
    got = repetition.repetition_rules(docs).collect()
    assert multiset((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == multiset(want)
    assert all(r.kept for r in got if r.doc_id is not None and r.doc_id < 25 and r.n_words >= 20)


@pytest.mark.parametrize("most_texts", [5000, 1])
def test_repeated_passages_match_a_search_of_all_places(docs, rows, most_texts):
    length, count = 100, Counter()
    texts = [(r[1] or "").encode() for r in rows]
    for text in texts:
        count.update(text[i : i + length] for i in range(len(text) - length + 1))
    want = []
    for r, text in zip(rows, texts, strict=True):
        gone = {j for i in range(len(text) - length + 1) if count[text[i : i + length]] > 1 for j in range(i, i + length)}
        want.append((r[0], len(text), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(text) if i not in gone)))
    got = passages.remove_repeated(docs, length, keep_first=False, most_texts=most_texts).collect()
    assert multiset((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == multiset(want)
    left = b"\n".join(bytes(r.kept) for r in passages.remove_repeated(docs, length, most_texts=most_texts).collect())
    assert all(passage in left for passage, n in count.items() if n > 1)  # the first copy stays whole
    assert len(left) < sum(map(len, texts))


PAGE = """<html class="has-sidebar"><head><title>T</title></head><body><header><a href=/>Home</a></header><div class="menu"><p>One, two, three.</p></div>
<div><ul><li><a href=/a>All about things</a><li><a href=/b>More things</a></ul></div><article><h1>Title &amp; more</h1><p>A first
  <b>paragraph</b>, with text&#33;<p>Second one.<ul><li>milk<li>eggs</ul><script>var x = "</p>";</script><aside>By the way, read this.</aside>
<form><p>Your mail, please.</p></form></article><div id="comments"><p>I disagree, strongly, with all of this.</p></div><footer>Imprint</footer></body>"""


def test_main_text_leaves_the_rest_of_a_page_out(spark):
    want = "Title & more\n\nA first paragraph, with text!\n\nSecond one.\n\nmilk\n\neggs"
    plain = PAGE.replace("<article>", "<div class=story>").replace("</article>", "</div>")
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, plain), (3, "u", None), (4, "u", ""), (5, "u", "<p>cut <b"), (1, "u", PAGE)], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in maintext.extract_main_text(pages).collect())
    assert got == [(1, want), (1, want), (2, want), (3, ""), (4, ""), (5, "cut")]


def test_passages_within_longer_shared_ones_occur_once(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("aeinorstl", k=5)) for _ in range(n))
    passage, before, after = prose(55), prose(60), prose(60)
    texts = [f"{prose(30)} {passage} {prose(30)}", *(f"{prose(30)} {before} {passage} {after} {prose(30)}" for _ in range(2))]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got[0] == texts[0] and [passage in got[i] for i in range(3)] == [True, False, False]
    assert before in got[1] and after in got[1] and before not in got[2] and after not in got[2]


STORY = "".join(f"<p>Paragraph {i} of the story, which is long enough, has commas, and ends here.</p>" for i in range(4))


def test_main_text_outside_of_articles_is_found():
    teasers = "<article><p>Read more</p></article><article><p>And more</p></article>"
    got = maintext.main_text(f"<body><div class=story>{STORY}</div>{teasers}</body>")
    assert all(f"Paragraph {i} " in got for i in range(4))
    got = maintext.main_text(f"<body><article>{STORY}</article><div><p>Not of the story.</p></div></body>")
    assert "Paragraph 3 " in got and "Not of" not in got


@pytest.mark.parametrize("around", ['div class="content no-sidebar"', 'div class="article-header"', 'article class="post no-comments"'])
def test_parts_of_class_names_say_nothing(around):
    got = maintext.main_text(f"<body><{around}>{STORY}</{around.split()[0]}><div class='wide sidebar'>{STORY.replace('story', 'other')}</div></body>")
    assert all(f"Paragraph {i} " in got for i in range(4)) and "other" not in got


@pytest.mark.parametrize("story", ["article", "main", "div class=story"])
def test_short_blocks_in_containers_of_the_story_stay(story):
    figure = "<div class=figure><p>A short note</p></div>"
    cells = "".join(f"<tr><td>row {i}</td><td>{i}</td></tr>" for i in range(50))
    links = "<div><ul><li><a href=/a>All about things</a></ul></div>"
    got = maintext.main_text(f"<body>{links}<{story}>{STORY * 3}{figure}<div class=data><table>{cells}</table></div></{story.split()[0]}></body>").split("\n\n")
    assert len(got) == 12 + 1 + 100 and "A short note" in got and "row 49" in got
    if story != "div class=story":
        got = maintext.main_text(f"<body>{links}<{story}><div class=text>{STORY}</div>{figure}</{story}></body>")
        assert got.endswith("A short note") and "All about" not in got


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 700
    pages = [(i, f"http://a/{i} b", f"<p>{i}</p>" * i) for i in range(40)] + [(100, "u", big), (101, "u", big), (102, None, big), (102, None, big), (103, "u", "small"), (104, "u", "small"), (None, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for folder, parts in (("a", 2), ("b", 7)):
        archives.write_archives(table.repartition(parts), str(tmp_path / folder), ranges=3, file_bytes=2000)
    names = sorted(x.name for x in (tmp_path / "a").iterdir() if "warc" in x.name and x.suffix == ".gz")
    assert len(names) > 3 and all((tmp_path / "a" / x).read_bytes() == (tmp_path / "b" / x).read_bytes() for x in names)
    got = archives.read_archives(spark, str(tmp_path / "a")).collect()
    assert Counter(r.page_id for r in got) == Counter(p[0] for p in pages)
    assert all(r.payload is None or bytes(r.payload).decode() == next(p[2] or "" for p in pages if p[0] == r.page_id) for r in got)
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got if r.page_id and r.page_id >= 100) == [
        (100, "revisit", 102, 1400), (101, "revisit", 102, 1400), (102, "response", None, 1400), (102, "revisit", 102, 1400), (103, "response", None, 5), (104, "response", None, 5)]
    damaged = tmp_path / "a" / names[0]
    data = damaged.read_bytes()
    damaged.write_bytes(data[: len(data) // 2])
    with pytest.raises(Exception, match="ends within|damaged|zlib|Error"):
        archives.read_archives(spark, str(tmp_path / "a")).count()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    code = languages.learn_languages(none)
    assert code.languages == []
    for df in (mixing.mix_sources(none), tokencounts.count_tokens(none), fingerprints.edit_resistance(none), bytepairs.decode_ids(bytepairs.encode_texts(none)), similar.similar_texts(none),
               languages.predict_languages(none, code), repetition.repetition_rules(none), passages.remove_repeated(none)):
        assert df.count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == maintext.extract_main_text(pages).count() == 0
