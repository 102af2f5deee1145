"""Tests for HTML block parsing, the linear-chain CRF and main text extraction. All pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from sensorlake.llm.crf import ChainModel, fit_crf
from sensorlake.llm.html_blocks import Block, leaf_blocks
from sensorlake.llm.main_text import extract_main_text, train_extractor
from sensorlake.llm.models import load_model, save_model
from tests.llm.corpus import collect_ordered_column, prose, create_table_df


def page(seed: int, label: str = "") -> tuple[str, str]:
    """Generate a page with a random layout and return its HTML and expected main text."""
    rng = Random(seed)

    def generate_passage() -> str:
        return prose(rng.randrange(10**6), rng.randint(2, 60))

    def generate_boilerplate() -> str:
        parts = [
            f"<nav><ul><li><a href=/>{prose(seed, 2)}</a><li><a href=/>Home</a></ul></nav>",
            f'<div class="ad">{generate_passage()}</div>',
            f"<aside><p>{generate_passage()}</aside>",
            f'<section id="readerComments"><p>{generate_passage()}<p>{generate_passage()}</section>',
            f"<footer>&copy; {generate_passage()}</footer>",
        ]
        return "".join(rng.sample(parts, rng.randint(0, 3)))

    blocks = [generate_passage() for _ in range(rng.randint(2, 6))]
    start_tag, end_tag = rng.choice(
        (("article", "article"), ('div class="post"', "div"))
    )
    inline_ad = (
        f'<div class="ad" {label.replace("1", "0")}>{generate_passage()}</div>'
        * rng.randint(0, 1)
    )
    body = f"<h1>{blocks[0]}</h1>{inline_ad}" + "".join(
        f"<p>{text}" for text in blocks[1:]
    )
    return (
        f"<body>{generate_boilerplate()}<{start_tag} {label}>{body}</{end_tag}>{generate_boilerplate()}",
        "\n\n".join(blocks),
    )


def create_pages_df(spark, html_pages):
    rows = [{"page_id": i, "html": html} for i, html in enumerate(html_pages)]
    return create_table_df(spark, "pages", rows).coalesce(2)


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    labelled_pages = [page(seed, 'data-main="1"')[0] for seed in range(150)]
    return train_extractor(create_pages_df(spark, [None, "", *labelled_pages]))


def test_held_out_pages_are_extracted_exactly(spark, model):
    html_pages, expected = zip(*map(page, range(1000, 1200)))
    actual = collect_ordered_column(
        extract_main_text(create_pages_df(spark, html_pages), model),
        "text",
        by="page_id",
    )
    assert actual == list(expected)


def test_handles_empty_large_and_malformed_pages(spark, model):
    paragraphs = [prose(seed, 20) for seed in range(3000)]
    html_pages = [
        None,
        "",
        "<nav><a href=/>Home</a></nav>",
        "<!--" * 50_000,
        "<a " * 50_000,
    ]
    html_pages.append(
        "<article>" + "<div>" * 20_000 + "".join(f"<p>{text}" for text in paragraphs)
    )
    actual = collect_ordered_column(
        extract_main_text(create_pages_df(spark, html_pages), model),
        "text",
        by="page_id",
    )
    assert actual == ["", "", "", "", "", "\n\n".join(paragraphs)]


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(spark, str(tmp_path), model)
    assert load_model(spark, str(tmp_path)) == model


def test_model_trained_on_empty_input_extracts_no_text(spark):
    empty_model = train_extractor(create_pages_df(spark, []))
    assert (
        extract_main_text(create_pages_df(spark, [page(0)[0]]), empty_model)
        .first()
        .text
        == ""
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p> f&nbsp;", ["a bc d e", "f"]),
        ("<P>&lt;b&gt; &amp;amp; &#233;&#xE9; 1 < 2", ["<b> &amp; éé 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</STYLE >a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<div title="a>b">x<div>y</div>z</span></div></div>', ["x", "y", "z"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ('\ufeff<!DOCTYPE html>cut <a href="x', ["cut"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
    ],
    ids=[
        "spacing",
        "references",
        "unshown",
        "nesting",
        "implied ends",
        "cut",
        "long numbers",
    ],
)
def test_parses_html_into_leaf_blocks(html, blocks):
    assert [block.text for block in leaf_blocks(html)] == blocks


def make_random_blocks(rng: Random, count: int) -> list[Block]:
    return [
        Block("x", rng.sample("abcd", 2), rng.random() < 0.5, rng.random() < 0.5)
        for _ in range(count)
    ]


def score(model: ChainModel, blocks: list[Block], labels) -> float:
    edge_types = [2, *[block.beside_previous for block in blocks[1:]]]
    return sum(
        model.transitions[edge_type][prev_label][label]
        + label * sum(map(model.weights.get, block.features))
        for block, edge_type, prev_label, label in zip(
            blocks, edge_types, [0, *labels], labels
        )
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    np_rng = np.random.default_rng(seed)
    weights = np_rng.normal(size=4).tolist()
    transitions = np_rng.normal(size=(3, 2, 2)).tolist()
    model = ChainModel(dict(zip("abcd", weights)), transitions)
    blocks = make_random_blocks(Random(seed), 7)
    best_labels = max(
        product((0, 1), repeat=7), key=lambda labels: score(model, blocks, labels)
    )
    assert model.viterbi(blocks) == list(best_labels)


def test_training_maximizes_log_likelihood():
    rng = Random(0)
    sequences = [make_random_blocks(rng, rng.randint(1, 5)) for _ in range(40)]

    def compute_log_likelihood(model: ChainModel) -> float:
        total = 0.0
        for blocks in sequences:
            path_scores = [
                score(model, blocks, labels)
                for labels in product((0, 1), repeat=len(blocks))
            ]
            total += score(
                model, blocks, [b.is_main for b in blocks]
            ) - np.logaddexp.reduce(path_scores)
        return total

    fitted_model = fit_crf(sequences, steps=400, penalty=0)
    np_rng = np.random.default_rng(0)
    for _ in range(10):
        weights = {
            name: weight + np_rng.normal(0, 0.02)
            for name, weight in fitted_model.weights.items()
        }
        transitions = fitted_model.transitions + np_rng.normal(0, 0.02, (3, 2, 2))
        assert compute_log_likelihood(
            ChainModel(weights, transitions.tolist())
        ) < compute_log_likelihood(fitted_model)
