"""Licenses, personal data, benchmark leaks, toxicity and page text on small made-up inputs."""

import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from queuecast.llm import decontamination, licenses, page_text, personal_data, toxicity

ROWS = [(1, None), (2, ""), (None, "x"), (3, "same"), (3, "same")]


def test_license_phrases_and_passages(spark):
    notice = licenses.PASSAGES["mit-text"].replace("to any person", "to any other person")
    rows = [*ROWS, (10, " MIT  License, mit license. Apache LICENSE"), (11, "general public license general public"),
            (12, f"Really: {notice}"), (13, "mitlicense é mit\nlicense")]
    found = {r["doc_id"]: tuple(r)[1:] for r in licenses.scanned_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[10] == (6, 3, 0, 4, "apache,mit", "apache,mit", 1.0)
    assert found[11] == (5, 1, 0, 0, "gpl", "gpl", 1.0)
    assert found[12][1] == 0 and found[12][5] == "mit-text" and 0.7 <= found[12][6] < 1
    assert found[13] == (4, 1, 2, 2, "mit", "mit", 1.0)
    assert found[1] == found[2] == (0, 0, None, None, "", "", 0.0)


PATTERNS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def _plain_spans(text):
    def passes(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
    found = [(*m.span(), kind) for kind, pattern in PATTERNS for m in re.finditer(pattern, text) if passes(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(3)
    # Made-up fragments of numbers and addresses.
    parts = ["1", "23", "456", "7890", "4111111111111111", ".", ".", " ", "-", "+", "(", ")", "@", "a", "b.c", "_", "é"]
    for _ in range(8000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 22)))
        assert personal_data.base_spans(text) == _plain_spans(text), text


def test_random_field_finds_held_out_examples_and_redacts(spark):
    weights, rng = personal_data.learned_weights(), random.Random(99)
    examples = [personal_data._example(rng) for _ in range(400)]
    right = sum([span for span, _ in personal_data.best_segments(text, 0, len(text), weights)] == truth
                for text, truth in examples)
    assert right >= 380
    # A made-up address and telephone number.
    rows = [(1, "mail jo@example.org or call (555) 010-4477 now", 99), (2, None, None)]
    found = personal_data.redacted(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()
    assert found[0]["text"] == "mail <email> or call <phone> now" and found[0]["n_chars"] == len(found[0]["text"])
    assert found[1]["text"] is None


def test_numbers_next_to_base_spans_are_found():
    weights, phone = personal_data.learned_weights(), "(555) 010-4477"
    # Made-up addresses, card and telephone numbers.
    for text, redacted in [(f"10.0.0.1 {phone}", "<ip> <phone>"), (f"4111 1111 1111 1111 {phone}", "<card> <phone>"),
                           (f"call 555-010-4477 10.0.0.1 {phone} 10.0.0.2 x", "call <phone> <ip> <phone> <ip> x"),
                           (f"10.0.0.1 10.0.0.2 {phone}", "<ip> <ip> <phone>")]:
        base, every = personal_data.personal_spans(text, weights)
        assert personal_data.redact(text, every) == redacted
        assert all(a[1] <= b[0] for a, b in itertools.pairwise(every))


def test_leaked_passages_survive_small_edits(spark):
    rng = random.Random(4)
    item = " ".join("".join(rng.choices("abcdeghiklmnorstu", k=rng.randint(2, 9))) for _ in range(40))
    other = " ".join("".join(rng.choices("abcdeghiklmnorstu", k=rng.randint(2, 9))) for _ in range(400))
    changed = item.replace(item.split()[10], "xq", 1).upper()
    documents = spark.createDataFrame([(1, f"{other}. {item}"), (2, f"{other} {changed}, {other}"), (3, other),
                                       (4, item[:len(item) // 2]), *ROWS], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_passages(documents, benchmark).collect()}
    assert found == {(1, 7), (2, 7), (4, 7)}
    assert decontamination.without_leaks(documents, benchmark).count() == documents.count() - 3
    assert decontamination.leaked_passages(documents, benchmark.limit(0)).isEmpty()


def test_excerpts_of_benchmark_items_are_found():
    rng = random.Random(12)

    def made_up(size):
        return "".join(rng.choices("abcdeghiklmnorstu", k=size))
    for size, quoted in [(200, 170), (320, 230), (200, 80), (1000, 80)]:
        item = made_up(size)
        index = decontamination.PassageIndex(decontamination.passages(0, 7, item))
        for start in (0, (size - quoted) // 2, size - quoted):
            text = f"{made_up(300)} {item[start:start + quoted]} {made_up(300)}"
            assert list(decontamination._found_in_batch(index, pa.array([text]))), (size, quoted, start)
        assert not list(decontamination._found_in_batch(index, pa.array([made_up(5000)])))


def test_edited_items_of_every_length_are_found():
    rng = random.Random(13)
    for size in range(10, 70):
        item = "".join(rng.choices("abcdeghiklmnorstu", k=size))
        edits = decontamination.allowed_edits(item.encode())
        changed = list(item)
        for i in range(edits):  # evenly spread, where they spoil most q-grams
            changed[(i + 1) * size // (edits + 1)] = "z"
        indexes = decontamination._indexes(tuple(decontamination.passages(0, 7, item)))
        text = pa.array([f"Some words, {''.join(changed)} and more of them"])
        assert any(list(decontamination._found_in_batch(index, text)) for index in indexes), (size, edits)


def test_short_benchmark_items_match_whole_words_and_remove_nothing(spark):
    documents = spark.createDataFrame([(1, "Her eyes are 142 shades of blue"), (2, "He said: “Yes”, 42."), (3, "4 2"), *ROWS[:2]],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "42"), (3, "Yes, 42!"), (4, "?")], "item_id long, text string")
    found = {tuple(r) for r in decontamination.leaked_passages(documents, benchmark).collect()}
    assert found == {(2, 1, 0), (2, 2, 0), (2, 3, 0)}
    assert decontamination.without_leaks(documents, benchmark).count() == documents.count()


def test_toxicity_is_learned_and_gradients_are_exact():
    rng = random.Random(6)
    common = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(300)]

    def text(toxic):
        # "zgrukk" with various endings stands for insults; it is made up for this test.
        words = rng.choices(common, k=rng.randint(5, 120))
        if toxic:
            words[rng.randrange(len(words))] = "zgrukk" + rng.choice(["", "en", "a", "ing"])
        return " ".join(words).encode()
    labels = np.array([i % 2 for i in range(600)])
    model = toxicity.train([text(label) for label in labels], labels, steps=200)
    scores = toxicity.score_texts(model, [text(i % 2) for i in range(300)] + [b""])
    assert ((scores[:300] >= 0.7) == (np.arange(300) % 2 == 1)).mean() > 0.95
    assert 0 <= scores[-1] <= 1
    small = toxicity.ToxicityModel(1)
    small.p = {name: value.astype(float) for name, value in small.p.items()}
    inside, starts, words, triples, _, at, mask = toxicity._prepared([text(1), b"a b"])
    x, truth = small.inputs(starts, words, triples, inside), np.arange(at.shape[1]) % 2
    scores, kept = small.forward(x, at, mask)
    grads, _ = small.gradients(x, at, kept, scores - truth)
    for name in ("hf", "hb", "xf", "cb", "attend", "out"):
        losses = []
        for step in (1e-4, -1e-4):
            small.p[name].flat[3] += step
            p = small.forward(x, at, mask)[0]
            small.p[name].flat[3] -= step
            losses.append(-(truth * np.log(p) + (1 - truth) * np.log(1 - p)).sum())
        assert abs((losses[0] - losses[1]) / 2e-4 - grads[name].flat[3]) < 1e-4


def test_minimum_cut_is_minimal():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 6)
        costs = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 1.5) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(side):
            own = sum(abs(c) for c, s in zip(costs, side) if (c > 0) != bool(s))
            return own + sum(w for (i, j), w in edges.items() if side[i] != side[j])
        best = min(cost(side) for side in itertools.product([0, 1], repeat=n))
        assert abs(cost(page_text.minimum_cut(costs, edges)) - best) < 1e-9


def test_main_text_of_pages(spark):
    html = ("<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>"
            "<nav><ul><li><a href=/a>Menu</a></ul></nav><script>var t='</p>';</script>"
            "<article><h1>A &amp; B</h1><p>First<b>bold</b>\n  line.<p>Second&nbsp;line.<br>End.</article>"
            "<div class='comments'><p>Nice post, thank you very much!</p></div><footer>&copy; 2020 X</footer></body>")
    rows = [(1, "u", html), (2, None, None), (None, "u", ""), (3, "u", "<nav>")]
    found = page_text.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == ["A & B Firstbold line. Second line. End.", "", "", ""]
    assert found[0]["n_chars"] == len(found[0]["text"])


def _article(html):
    return page_text.main_text(html, page_text.trained_weights())


def test_only_really_hidden_elements_are_skipped():
    line = "The town hall opens a new reading room for children next week."
    for start, end in [('<body class="overflow-hidden">', "</body>"), ('<div class="overflow-hidden">', "</div>"),
                       ("<div data-hidden='1' style='overflow:hidden'>", "</div>"), ('<div hidden="false">', "</div>")]:
        assert _article(f"{start}<article><p>{line}</p></article>{end}") == line, start
    assert _article(f'<article><p>See <a href="/hidden-gems">our tips</a>. {line}</p></article>') == f"See our tips. {line}"
    for start in ["<div hidden>", '<div class="a" HIDDEN="">', '<div style="color:red; display : none">']:
        html = f"<article><p>{line}</p>{start}<div>Not</div><p>shown at all, never.</p></div><p>{line}</p></article>"
        assert _article(html) == f"{line} {line}", start


def test_wrappers_named_after_boilerplate_keep_the_article():
    line = "The town hall opens a new reading room for children next week."
    menu, aside = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul>", "<p>Sign up for our weekly letter.</p>"
    for wrapper in ["has-sidebar", "content-sidebar-wrap", "page no-menu", "sidebar", "widget", "x"]:
        for tag in ["main", "article"]:
            html = (f'<body><div class="{wrapper}"><div class="site-nav">{menu}</div><{tag}><h1>Reading room</h1><p>{line}</p>'
                    f'<p>{line}</p></{tag}><div class="sidebar-primary">{aside}</div></div></body>')
            assert _article(html) == f"Reading room {line} {line}", (wrapper, tag)
    # Made-up comments, each an article element of its own.
    comments = f'<div class="comments-area"><article><p>{line}</p></article><article><p>{line}</p></article></div>'
    assert _article(f"<article><p>{line}</p><p>{line}</p></article>{comments}") == f"{line} {line}"


def test_elements_without_end_tag_do_not_swallow_the_page():
    line = "The town hall opens a new reading room for children next week."
    article = f"<article><p>{line}</p><p>{line}</p></article>"
    for before in ['<svg class="icon"/>', "<svg/>", '<svg class="icon">', "<button>", "<p hidden>Not shown.", "<div hidden>",
                   "<ul><li hidden>Not shown.</ul>", "<table><tr hidden><td>Not shown.<tr><td></table>", "<style>p {}"]:
        for after in ["", '<svg class="icon"><path d="M0"/></svg><button>Go</button><div></div><p></p>']:
            assert _article(f"<body>{before}{article}{after}</body>") == f"{line} {line}", (before, after)
    assert _article(f"<article><p>{line}<p hidden>Not shown at all, never.<p>{line}</article>") == f"{line} {line}"


def test_added_addresses_are_found_whole():
    # Made-up addresses and numbers.
    weights = personal_data.learned_weights()
    for address in ("bartholomew.featherstonehaugh @ example.com", "jo.m.smith-jones @ mail.example.co.uk",
                    "a" * 60 + " @ " + "b" * 50 + ".example.org"):
        text = f"write to {address} today"
        assert personal_data.personal_spans(text, weights)[1] == [(9, 9 + len(address), "email")]
    for text in ("in the years 1990-2000 2001-2010 it", "where x@y holds"):
        assert not personal_data.personal_spans(text, weights)[1]


def test_titles_and_linked_paragraphs_of_an_article_stay():
    html = ('<nav><a href="/">Home</a></nav><article><div class="entry-header"><h1>A title</h1></div><p>Some words.</p>'
            '<p><a href="/b">All of this paragraph is a link</a></p></article><footer>Imprint</footer>')
    assert page_text.main_text(html, page_text.trained_weights()) == "A title Some words. All of this paragraph is a link"


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<!-- ", "<p>a<b>", "<i></u>"])
def test_large_broken_pages_take_seconds(part):
    started = time.monotonic()
    page_text.main_text(part * (1_000_000 // len(part)), page_text.trained_weights())
    assert time.monotonic() - started < 60
