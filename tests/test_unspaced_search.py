"""Tests for tokenizing and searching Chinese and Japanese text."""

import random

import pytest

from factatlas import cli
from factatlas.functions.text import Analyser
from factatlas.search import single
from factatlas.sources.index_files import read_index, stage_document_changes
from factatlas.sources.store import Store
from tests.support.brute_force import (
    ReferenceField,
    combine_boolean_hits,
    rank_hits,
    tokens,
)
from tests.support.build import make_df, make_page_xml, write_dump
from tests.support.compare import collect_rows, collect_column

DOCS_SCHEMA = "doc_id BIGINT, content STRING"


def test_only_unspaced_analyser_segments_text_without_whitespace(spark):
    expected = {
        "東京タワーは333mです。": ["東", "京", "タワー", "は", "333m", "で", "す"],
        "D.C.の𠮷田'S N'Djamena": ["d.c", "の", "𠮷", "田", "s", "n'djamena"],
        "Bogotá, 서울 49035.5": ["bogotá", "서울", "49035.5"],
    }
    texts_df = make_df(spark, zip(expected), "text STRING")
    assert (
        dict(collect_rows(texts_df.select("text", Analyser.UNSPACED.tokens("text"))))
        == expected
    )
    default_tokens = collect_rows(
        texts_df.select("text", Analyser.WORDS.tokens("text"))
    )
    assert default_tokens == [(text, tokens(text)) for text in expected]


def test_saved_index_keeps_its_analyser_for_searches_and_updates(
    spark, tmp_path, capsys
):
    pages = [
        make_page_xml(1, "Japan", "日本の首都は東京です。"),
        make_page_xml(2, "Kyoto", "京都の東に山がある。"),
    ]
    dump_path = write_dump(tmp_path / "dump.xml", pages)
    index_path = str(tmp_path / "index")
    assert cli.main(["index-articles", dump_path, index_path, "--unspaced"]) == 0
    assert cli.main(["search-articles", index_path, "東京"]) == 0
    assert [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()] == [
        "Japan"
    ]

    store = Store(spark, index_path)
    added_df = make_df(
        spark, [(3, "中国的首都是北京。", "China")], f"{DOCS_SCHEMA}, title STRING"
    )
    stage_document_changes(store, added_df.limit(0), added_df)
    store.publish()
    hits_df = single.search_phrase(read_index(spark, index_path), "content", "首都")
    assert sorted(collect_column(hits_df, "doc_id")) == [1, 3]
