"""Personal data: the patterns against plain regular expressions, the tagger on texts that it never saw."""

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from quietline.llm.private_data import KINDS, fit_tagger, hide_spans, pattern_spans, tagged_spans
from tests.conftest import data_root

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def _texts(folder):
    table = pq.read_table(os.path.join(data_root(), folder, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    return list(zip(table["doc_id"], table["text"], strict=True))


def _valid_card(found):
    digits = [int(d) for d in found if d.isdigit()]
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def _plain_spans(text):
    kept = [
        (EMAIL, lambda found: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", _valid_card),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= sum(c.isdigit() for c in found) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, keep) in enumerate(kept) for m in re.finditer(pattern, text) if keep(m[0])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_agree_with_plain_expressions(folder):
    found = 0
    for _, text in _texts(folder):
        spans = pattern_spans(text or "")
        assert spans == _plain_spans(text or "")
        found += len(spans)
    assert found > 20


def test_the_tagger_finds_hidden_forms_in_unseen_texts():
    docs = [(i, text) for i, text in _texts("sf0.1") if text]
    tagger = fit_tagger([text for i, text in docs if i % 2 and re.search("[0-9@]", text)][:3000])
    unseen = [text for i, text in docs if i % 2 == 0]
    known = [pattern_spans(text) for text in unseen]
    # Texts as they are hold nothing besides what the patterns find.
    assert sum(map(len, tagged_spans(tagger, unseen, known))) <= 3
    draw = np.random.default_rng(11)
    hidden = [hide_spans(text, spans, draw) for text, spans in zip(unseen, known, strict=True) if spans]
    texts = [text for text, _ in hidden]
    left = [pattern_spans(text) for text in texts]
    tagged = tagged_spans(tagger, texts, left)
    for kind in range(len(KINDS)):
        truth = [(n, a, b) for n, (_, spans) in enumerate(hidden) for k, a, b in spans if k == kind]
        hits = sum(any(k == kind and abs(a - c) + abs(b - d) <= 2 for k, c, d in tagged[n]) for n, a, b in truth)
        assert len(truth) >= 50 and hits >= 0.9 * len(truth), (KINDS[kind], hits, len(truth))


def test_forms_written_by_hand():
    docs = [(i, text) for i, text in _texts("sf0.1") if text]
    tagger = fit_tagger([text for _, text in docs if re.search("[0-9@]", text)][:3000])
    # Made-up addresses and numbers.
    texts = ["write to ann.lee (at) example.org today", "the host 10[.]20[.]30[.]40 answers", "there were 1200 people in 1987, 35 of them late"]
    found = [[(KINDS[k], text[a:b]) for k, a, b in spans] for text, spans in zip(texts, tagged_spans(tagger, texts, [[]] * 3), strict=True)]
    assert found == [[("email", "ann.lee (at) example.org")], [("ip", "10[.]20[.]30[.]40")], []]
