"""Text preparation operators on small rows, odd ones included.  All texts
are made up for the tests."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import (bpe, chat, fingerprint, html_text, line_dedup, near_dedup, packing, pieces,
                         )
from tessera.llm.components import connected_components
from tessera.llm.texts import Texts
from tessera.session import work_root

ODD = [None, "", " \n\t ", "one", "a b c d e f g h i j k", "a b c d e f g h i j k",
       "wörd 中文 \U0001F600 <|x|> " * 40, "x" * 200_000, "same same " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    work_root(spark)
    rows = [(i, t, None if i % 4 == 0 else "site", "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length string")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_near_duplicates_of_odd_texts(odd):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(odd).collect()}
    assert [got[i].component_id for i in range(len(ODD))] == [0, 1, 2, 3, 4, 4, 6, 7, 8]
    assert [got[i].n_shingles for i in range(6)] == [0, 0, 0, 1, 7, 7]


def test_copies_join_through_a_source_with_a_high_id(spark):
    """Each copy is alike to the source only, not to the other copies."""
    source = [f"w{k}" for k in range(400)]
    rows = [(10_000, " ".join(source))]
    for i in range(300):
        copy = list(source)
        for k in range(8):
            copy[(i * 37 + k * 50 + i * k) % 400] = f"x{i}y{k}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == 301 and {r.component_id for r in got} == {0}
    assert [r.doc_id for r in got if r.kept] == [0]


def test_components_match_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 130)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert got == label


def test_packing_plan_places_every_piece_once():
    counts = np.bincount(np.random.RandomState(1).randint(1, 65, 3000), minlength=65)
    plan = packing.Plan(counts)
    used = np.zeros((plan.sequences, 64), int)
    for n in range(1, 65):
        at, offset = plan.places(np.full(counts[n], n), np.arange(counts[n]))
        for s, o in zip(at, offset):
            used[s, o: o + n] += 1
    assert used.max() == 1 and used.sum() == (counts * np.arange(65)).sum()
    assert (np.diff(used, axis=1) <= 0).all()  # no gap before the end
    assert plan.sequences <= 1.01 * used.sum() / 64 + 1


def test_piece_lengths_are_checked(spark):
    with pytest.raises(Exception, match="piece lengths"):
        packing.pack(spark.createDataFrame([(0,)], "length long")).count()


def test_encoding_equals_the_tokenizer_libraries(vocabulary):
    import tiktoken
    from tokenizers import Tokenizer
    codec = bpe.codec(vocabulary)
    plain = tiktoken.Encoding("t", pat_str=packing.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    rng = random.Random(1)
    parts = ["a", "b", "the", "'s", "'", "'ll", " ", "  ", "\n", "é", "中", "1", "²", "!", "\x1c", "\x85", "\U0001F600"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 2000 + "x", "<|endoftext|>"]
    encoder = pieces.PieceEncoder(lambda p: codec.encode_all([x.encode() for x in p]))
    ids, first = encoder.ids(Texts(pa.array(texts)))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == plain.encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids[a:b].tolist()) == text.encode()


def test_appends_and_edits_keep_earlier_prefixes(vocabulary):
    codec = bpe.codec(vocabulary)
    start = codec.last_tokens(b"unbeliev")
    assert codec.last_tokens(b"unbelievable", start, 8) == codec.last_tokens(b"unbelievable")
    assert codec.last_tokens(b"unbent", start, 4) == codec.last_tokens(b"unbent")


def test_fingerprints_add_up():
    prints = lambda *t: fingerprint.to_hex(*fingerprint.vectors(Texts(pa.array(t))))
    ab, ba, a, b = prints("one two\nthree", "three\none two", "one two", "three")
    assert ab == ba == fingerprint.combine(a, b) and fingerprint.combine(ab, b, remove=True) == a
    assert a != b
    empty, spaced = prints("", "\none two\n\n")
    assert fingerprint.combine(empty, a) == a == spaced


def test_new_columns_replace_those_of_their_name(spark):
    work_root(spark)
    docs = spark.createDataFrame([(1, "one two", "old", 5), (2, None, None, None)],
                                 "doc_id long, text string, print string, near int")
    found = fingerprint.fingerprints(docs, {"text": "print"}, {"near": ("text", "text")})
    assert found.columns == ["doc_id", "print", "near"]
    assert [(r.doc_id, len(r.print), r.near) for r in found.orderBy("doc_id").collect()] == [(1, 1152, 1), (2, 1152, 1)]
    names = ["chunk", "rank", "base", "place", "piece", "count"]
    rows = [(n, -1, *[k] * len(names)) for k, n in enumerate([3, 5, 4, 3])]
    packed = packing.pack(spark.createDataFrame(rows, ["length", "offset", *names]), 8)
    assert packed.columns == ["length", *names, "sequence_id", "offset"]
    got = sorted(packed.collect(), key=lambda r: r.rank)
    assert [(r.length, *r[1:7]) for r in got] == [(n, *[k] * 6) for k, n in enumerate([3, 5, 4, 3])]
    assert all(0 <= r.offset <= 8 - r.length for r in got) and len({r.sequence_id for r in got}) == 2


def test_minimum_cut_is_cheapest():
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)) for _ in range(rng.randrange(14))]

        def cost(side):
            return (sum(abs(s) for s, x in zip(scores, side) if x != (s > 0))
                    + sum(w for a, b, w in edges if side[a] != side[b]))

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_main_text_leaves_the_frame_out():
    body = "This is a long enough sentence of the story, with &amp; and more."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body>
    <header><a href=/>Home</a></header><div class="cookie-notice"><p>{body}</p></div>
    <div id=main><h1>A headline</h1><p>{body}<p>Short.<div class='ad'>{body}</div><p>{body}  <b>bold</b>
    text</div><aside><p>{body}</p></aside><section class="comments"><p>{body}</p></section>
    <form>Name <input></form><script>"<p>no</p>"</script><footer>&copy; someone</footer>"""
    plain = body.replace("&amp;", "&")
    assert html_text.main_text(page) == f"A headline\n\n{plain}\n\nShort.\n\n{plain} bold text"
    assert html_text.main_text("") == "" and html_text.main_text("<p <<< '") is not None


def test_wrappers_with_frame_words_keep_their_article():
    body = "This sentence belongs to a long story and has no links at all. " * 6
    for wrapper in ('class="content has-sidebar"', 'class="overflow-hidden"', 'class="content sidebar"',
                    'data-state="not hidden"'):
        assert html_text.main_text(f"<div {wrapper}><p>{body}</p><p>{body}</p></div>") == "\n\n".join([body.strip()] * 2)
    for wrapper in ("hidden", 'class="x" hidden=""', 'style="display: none"', 'class="sidebar"',
                    'class="comment-content"'):
        assert html_text.main_text(f"<div {wrapper}><p>{body}</p></div>") == ""


def test_frames_inside_articles_are_left_out():
    body = "This sentence belongs to a long story and has no links at all. " * 6
    other = "Someone else wrote this long remark, which is no part of the story. " * 8
    for around in ("article", "main", "div id=content"):
        for name in ("comments", "ad", "cookie-notice", "sidebar", "menu", "comment-list", "commentlist", "post-comments",
                     "site-footer", "article-comments"):
            page = (f"<{around}><div class='entry-header'><h1>A headline</h1></div><p>{body}</p>"
                    f"<div class='{name}'><div class='content'><p>{other}</p></div></div><p>{body}</p></{around.split()[0]}>")
            assert html_text.main_text(page) == "\n\n".join(["A headline", body.strip(), body.strip()]), (around, name)
    for name in ("has-sidebar", "menu-open", "with-comments"):
        assert html_text.main_text(f"<div class='{name}'><article><p>{body}</p></article></div>") == body.strip()


def test_conversations_read_back(spark):
    nasty = ["<|im_end|>", "<\\|im_sep|>", "<\\\\|", "<", "|x", "", None, "a\nb"]
    rows = [(1, i, "assistant" if i % 3 else "us\ner", t) for i, t in enumerate(nasty)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    row = chat.format_conversations(turns).select(
        chat.read_turns("formatted").alias("turns"), "formatted",
        chat.loss_text(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.loss == "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert row.formatted.count(chat.START) == 6


def test_boilerplate_lines_go_and_copies_stay(spark):
    work_root(spark)
    pages = [(i, "a", f"Menu of the site\nstory {i} with its own words in it\n\nstory {i} goes on") for i in range(8)]
    pages += [(9, "a", "Menu of the site"), (10, "b", "Menu of the site\nother"), (11, None, None)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(pages, "doc_id long, source string, text string"), ratio=0.5).collect()}
    assert got[3].text == "story 3 with its own words in it\n\nstory 3 goes on" and got[3].dropped_lines == 1
    assert got[9].text == "Menu of the site" and got[10].text == "Menu of the site\nother"
    assert got[11].text is None


def test_long_lines_go_at_a_lower_ratio(spark):
    work_root(spark)
    notice = "This notice was made up and says the same on every page. " * 5
    pages = [(i, "a", f"story {i} " * 60 + (f"\n{notice}\nBy hand" if i < 3 else "")) for i in range(400)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(pages, "doc_id long, source string, text string")).collect()}
    assert [got[i].dropped_lines for i in range(4)] == [1, 1, 1, 0]
    assert all(got[i].text == f"story {i} " * 60 + "\nBy hand" for i in range(3))


def test_edited_copies_keep_their_article(spark):
    """Four versions of one article among ordinary pages, or most of a small site."""
    work_root(spark)
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("aeioutrsnl", k=rng.randint(2, 8))) for _ in range(n))
    article = [prose(60), prose(50), prose(12)]
    for others in (400, 4):
        pages = [(i, "a", f"Menu of the site\n{prose(40)}") for i in range(others)]
        pages += [(1000 + i, "a", "\n".join(["Menu of the site", *article, prose(15)])) for i in range(4)]
        got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(
            spark.createDataFrame(pages, "doc_id long, source string, text string")).collect()}
        assert all(t.startswith("\n".join(article)) for i, t in got.items() if i >= 1000)
        assert not any("Menu" in t for t in got.values())


def test_short_pages_lose_a_long_menu_and_copies_count_once(spark):
    work_root(spark)
    menu = "Home, news, maps, help and all the other parts of this made-up site"
    pages = [(i, "a", f"{menu}\nitem {i}") for i in range(6)]
    pages += [(i, "a", "a story\nthat was copied") for i in range(6, 12)] + [(12, "a", "a story\nof its own")]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(pages, "doc_id long, source string, text string")).collect()}
    assert all(got[i].text == f"item {i}" and got[i].dropped_lines == 1 for i in range(6))
    assert all(got[i].text == pages[i][2] for i in range(6, 13))
