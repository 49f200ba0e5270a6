"""Synthetic edge-case and malformed dump files, with their expected parsed rows."""

MALFORMED_ROW = ("malformed", None, None)


def _make_page(page_id: object, text: str = "t") -> str:
    return f"<page><id>{page_id}</id><revision><text>{text}</text></revision></page>\n"


def _make_valid_row(page_id: int, text: str | None = "t") -> tuple:
    return "valid", page_id, text


_EMBEDDED_PAGES = f"see\n{_make_page(8)}{_make_page(9)}"
_TRUNCATED_PAGE = "<page><id>7</id><revision><text>cu"

# Maps each file name to its content and expected (status, id, text) rows.
EDGE_CASE_DUMPS = {
    "unclosed": (
        f"<mediawiki>{_make_page(1)}" + "<page><id>2</id>\n" * 40,
        [_make_valid_row(1), *[MALFORMED_ROW] * 40],
    ),
    "stray-text": (
        f"before{_make_page(1)}a & <b>{_make_page(2)}</mediawiki> ",
        [_make_valid_row(1), MALFORMED_ROW, _make_valid_row(2)],
    ),
    "stray-tag": (
        f"{_make_page('x')}</page><!-- c -->{_make_page(2)}",
        [("bad_id", None, None), MALFORMED_ROW, _make_valid_row(2)],
    ),
    "lost-opening": (
        f"<id>5</id></page>{_make_page(1).strip()}{_make_page(2)}",
        [_make_valid_row(1), _make_valid_row(2)],
    ),
    "quoted-opening": (
        _make_page(1, "<![CDATA[a <page> b]]>"),
        [_make_valid_row(1, "a <page> b")],
    ),
    "quoted-closing": (
        _make_page(1, "<![CDATA[a </page> b]]>"),
        [_make_valid_row(1, "a </page> b")],
    ),
    "quoted-pages": (
        f"{_TRUNCATED_PAGE}{_make_page(1, f'<![CDATA[{_EMBEDDED_PAGES}]]>')}stray{_make_page(2)}",
        [
            MALFORMED_ROW,
            _make_valid_row(1, _EMBEDDED_PAGES),
            MALFORMED_ROW,
            _make_valid_row(2),
        ],
    ),
    "commented": (
        "<page><!-- <page> <page> --><id>1</id></page >",
        [_make_valid_row(1, None)],
    ),
    "nested": (
        f"<page><id>1</id><x><page>{_make_page(8)}</page>{_make_page(9)}</x></page>",
        [_make_valid_row(1, None)],
    ),
    "cut-in-a-quote": (
        f"{_TRUNCATED_PAGE}<![CDATA[t\n{_make_page(1)}{_make_page(2)}",
        [MALFORMED_ROW, _make_valid_row(1), _make_valid_row(2)],
    ),
    "cut-and-closed-late": (
        f"{_TRUNCATED_PAGE}{_make_page(1)}{_make_page(2)}</page>",
        [MALFORMED_ROW, _make_valid_row(1), _make_valid_row(2), MALFORMED_ROW],
    ),
    "cut-after-the-tag": (
        f"{_make_page(1, 'é')}stray<page>",
        [_make_valid_row(1, "é"), MALFORMED_ROW, MALFORMED_ROW],
    ),
    "only-tags": ("\ufeff<page><page>", [MALFORMED_ROW, MALFORMED_ROW]),
    "no-pages": ("<mediawiki></mediawiki>", []),
}


def expected_pages() -> list[tuple]:
    """Return the expected (file name, status, id, text) rows for all ``EDGE_CASE_DUMPS``."""
    return [(name, *row) for name, (_, rows) in EDGE_CASE_DUMPS.items() for row in rows]
