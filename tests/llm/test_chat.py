from hashlib import sha256

import pytest

from smogcast.llm.chat import conversation_digests, format_conversations, read_turns
from smogcast.llm.templates import TemplateError, compile_template

# turns made up for the test; some hold the template's own control strings
TURNS = [(1, 0, "user", "Hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "assistant", "\\ and\nlines"), (2, 0, "user", None),
         (3, 1, "assistant", ""), (3, 0, "system", "be brief")]


def test_conversations_read_back_unchanged(spark):
    formatted = format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string"))
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for row in formatted.collect():
        turns = [(role, text or "") for conv, _, role, text in sorted(TURNS, key=lambda t: t[:2]) if conv == row.conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert read_turns(row.formatted) == turns
        assert digests[row.conv_id].loss_chars == len(learnt)
        assert digests[row.conv_id].loss_sha256 == sha256(learnt.encode()).hexdigest()


def test_template_language():
    render = compile_template("{% set a = 'x' + 'y' %}{{ a }}{% if b and not c %}B{% else %}z{% endif %}{% for i in b %}{% generation %}{{ i }}{% endgeneration %},{% endfor %}")
    assert render(b=["p", "q"]) == ("xyBp,q,", [(3, 4), (5, 6)])
    with pytest.raises(TemplateError):
        compile_template("{% for i in b %}")
