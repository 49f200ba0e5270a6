"""Tests for iterative template expansion against a pure-Python recursive descent reference."""

import random
import string
from itertools import pairwise

import pytest
from pyspark.serializers import CloudPickleSerializer

from factatlas.limits import INSERTED_CHARS
from factatlas.operators.templates import expand_templates
from factatlas.session import overridden
from tests.support.build import make_df
from tests.support.compare import collect_rows
from tests.support.transclusion import expand_template_calls

PAGES_SCHEMA = "page_id BIGINT, title STRING, wikitext STRING, redirect_title STRING"


def run_template_expansion(spark, texts, bodies, **redirects):
    """Map each input text to its expanded text, number of replaced calls and status."""
    templates = [(name, body, None) for name, body in bodies.items()]
    templates += [
        (name, "#REDIRECT", f"Template:{target}") for name, target in redirects.items()
    ]
    template_pages = [
        (page_id, f"Template:{name}", *rest)
        for page_id, (name, *rest) in enumerate(templates)
    ]
    articles_df = make_df(
        spark,
        [(page_id, text, text) for page_id, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    expanded_df = expand_templates(
        articles_df, make_df(spark, template_pages, PAGES_SCHEMA)
    )
    return {text: tuple(result) for _, text, *result in collect_rows(expanded_df)}


def test_expands_innermost_calls_first_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(
        CloudPickleSerializer, "dumps", lambda *_: pytest.fail("Python in a task")
    )
    bodies = {
        "Greet": "Hi {{{1}}}{{{end|!}}}",
        "Twice": "{{Greet|{{{1}}}}} {{Greet|{{{1}}}}}",
        "Row": "a|b",
        "Either": "{{{a|{{{b|{{Row}}}}}}}}",
        "A": "a{{B}}",
        "B": "b{{A}}",
        "If": "{{#if:x|y}}",
    }
    expected = {
        "{{greet|Ann}}": ("Hi Ann!", 1, "complete"),
        "{{Greet| end = ? |[[A|b]]}}": ("Hi [[A|b]]?", 1, "complete"),
        "{{Twice|{{Greet|x}}}}": ("Hi Hi x!! Hi Hi x!!", 4, "complete"),
        "{{Unknown|{{Greet|y}}}} {{open|": ("{{Unknown|Hi y!}} {{open|", 1, "complete"),
        "<!-- {{Greet|z}} --> {{formatnum:1200}}": (
            "<!-- {{Greet|z}} --> 1200",
            0,
            "complete",
        ),
        "{{Greet|{{Row}}|end=1|end=$2}}{{Greet}}": (
            "Hi a|b$2Hi {{{1}}}!",
            3,
            "complete",
        ),
        "{{Either}} {{Either|b=é}}": ("a|b é", 3, "complete"),
        "{{Hello|Bo}} {{Gone|x}}": ("Hi Bo! {{Nowhere|x}}", 3, "complete"),
        "{{A}}": ("ab{{A}}", 2, "loop"),
        "{{If}}": ("{{#if:x|y}}", 1, "unevaluated"),
        "No calls.": ("No calls.", 0, "complete"),
    }
    assert (
        run_template_expansion(spark, expected, bodies, Hello="Greet", Gone="Nowhere")
        == expected
    )


@pytest.mark.usefixtures("either_plans")
def test_random_pages_match_recursive_descent_reference(spark):
    rng = random.Random(5)

    def generate_markup(names, depth):
        def generate_fragment():
            if not depth or rng.random() < 0.3:
                return rng.choice(
                    ["x", " é ", "k=v", "|", "<!--{{A}}|-->", " { ", " ] "]
                )
            name = rng.choice([*names, "Other"])
            inner_markup = generate_markup(names, depth - 1)
            patterns = [
                "{{N|I }}",
                "{{N}}",
                "{{n|k=I |x}}",
                "{{{1}}}",
                "{{{k|I }}}",
                "[[L|I ]]",
            ]
            return rng.choice(patterns).translate(
                {78: name, 110: name.lower(), 73: inner_markup}
            )

        return "".join(generate_fragment() for _ in range(rng.randint(1, 3)))

    bodies = {
        "A": "{{{1}}}" + generate_markup("BC", 1),
        "B": generate_markup("C", 2),
        "C": generate_markup("", 2) + "{{{k}}}",
    }
    reference_templates = [
        {"name": name, "body": body, "redirect": None} for name, body in bodies.items()
    ]
    for template in reference_templates:
        template["body"] = template["body"].replace("<!--{{A}}|-->", "")
    texts = {"{{C}}" + generate_markup("ABC", 2) for _ in range(300)}
    actual = {
        text: result[0]
        for text, result in run_template_expansion(spark, texts, bodies).items()
    }
    assert actual == {
        text: expand_template_calls(text, reference_templates)[0] for text in texts
    }


def test_page_exceeding_expansion_limit_is_unchanged(spark):
    call_chain = pairwise(string.ascii_uppercase)
    bodies = {name: ("{{" + callee + "}}") * 2 for name, callee in call_chain}
    bodies["Echo"] = "{{{1}}}" * 9
    echo_call = "{{Echo|" + "x" * 20 + "}}"
    with overridden(spark, {INSERTED_CHARS.setting: 100}):
        assert run_template_expansion(spark, ["{{A}}", "{{Y}}", echo_call], bodies) == {
            "{{A}}": ("{{A}}", 0, "too_large"),
            "{{Y}}": ("{{Z}}{{Z}}", 1, "complete"),
            echo_call: (echo_call, 0, "too_large"),
        }


@pytest.mark.usefixtures("either_plans")
def test_calls_of_different_sizes_can_reach_exact_expansion_limit(spark):
    bodies = {"Big": "b" * 70, "Mid": "m" * 20 + "{{Dot}}", "Dot": "."}
    at_limit = "{{Dot}}{{Other|{{Big}}}}{{Mid}}{{Dot}}"
    over_limit = "{{Big}}{{Mid}}" + "{{Dot}}" * 3
    # A call in a template body counts as len(name) + 2, so the pages insert 98 and 99 characters.
    with overridden(spark, {INSERTED_CHARS.setting: 98}):
        assert run_template_expansion(spark, [at_limit, over_limit], bodies) == {
            at_limit: (".{{Other|" + "b" * 70 + "}}" + "m" * 20 + "..", 5, "complete"),
            over_limit: (over_limit, 0, "too_large"),
        }


def test_terabyte_expansion_is_rejected_without_being_materialized(spark):
    bodies = {"Echo": "{{Again|" + "{{{1}}}" * 1000 + "}}", "Again": "{{{1}}}" * 1000}
    actual = run_template_expansion(
        spark, [("{{Echo|" + "x" * 10_000 + "}}") * 100], bodies
    )
    assert [result[1:] for result in actual.values()] == [(0, "too_large")]
