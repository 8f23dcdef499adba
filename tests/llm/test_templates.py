import pytest

from barledger.llm.templates import (
    RenderBuffer,
    TemplateError,
    compile_template,
    fold,
    parse,
)

# Synthetic chat turn used as test data.
TURN = {
    "role": "user",
    "text": " hi ",
    "index0": 2,
    "first": False,
    "last": True,
    "length": 3,
}


def render(body, **constants):
    buffer = RenderBuffer()
    compile_template(f"{{% for m in messages %}}{body}{{% endfor %}}", constants).turn(
        TURN, buffer
    )
    return "".join(buffer.parts), buffer.generated


@pytest.mark.parametrize(
    "body, text",
    [
        ("{{ upper(m.role) + ':' + trim(m.text) }}{# unseen #}", "USER:hi"),
        ("a \n {{- loop.length - 1 -}} \n b {{ loop.index0 % 2 }} c", "a2b 0 c"),
        (
            "{% if loop.first %}1{% elif m.role in ('user', 'tool') %}2{% else %}3{% endif %}",
            "2",
        ),
        (
            "{{ 'x' if not loop.first and loop.last and loop.index0 >= 2 else 'y' }}",
            "x",
        ),
        ("{{ '' or m.role }}", "user"),
    ],
)
def test_renders_expected_text(body, text):
    assert render(body)[0] == text


def test_nested_generation_blocks_produce_single_span():
    inner = "{% generation %}{{ m.text }}{% endgeneration %}"
    assert render(f"é{{% generation %}}<{inner}>{{% endgeneration %}}.") == (
        "é< hi >.",
        [(1, 7)],
    )


def test_constants_are_folded_and_dead_branches_dropped():
    source = "a{{ upper(bos + 'x') }}{% if 1 + 1 == 2 and on %}b{% else %}{{ m.text }}{% endif %}c"
    (node,) = fold(parse(source), {"bos": "<s>", "on": True})
    assert node.expression.value == "a<S>Xbc"


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.text.upper() }}",
        "{{ ''.__class__ }}",
        "{{ open('x') }}",
        "{{ 'x' * 1000000000 }}",
        "{{ [c for c in m.text] }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ m.text",
        "{% if m.text %}",
        "{% import os %}",
        "{% for n in messages %}{% endfor %}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(body):
    with pytest.raises(TemplateError):
        render(body)


def test_rejects_loop_variable_outside_loop():
    with pytest.raises(TemplateError):
        compile_template("{{ m.text }}{% for m in messages %}{% endfor %}")
