from smogcast.llm.licences import PHRASES, document_licences


def test_phrase_places_equal_a_plain_scan(spark, save, words):
    texts = ["Licensed CC-BY, all rights reserved. CC BY!", "the GNU General Public License", "all rights", None, "", "cc by " * 4000, "plain text"]
    got = document_licences(spark, save("documents", list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in got:
        w = words(texts[row.doc_id], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert len(got) == len(texts)


def test_notices_with_added_missing_and_changed_words(spark, save):
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    texts = [isc, "x " + isc.replace("hereby ", "") + " y", "sold with or without fee", "Released under the MIT license."]
    got = document_licences(spark, save("documents", list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {0: "isc", 1: "isc", 2: "", 3: "mit"}
