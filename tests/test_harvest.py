"""Tests for crawl traversal, checked against a reference loop, and for page parsing."""

import json
import random
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import chain, count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentloom import DEFAULTS
from rentloom.harvest import landing, links, markup, queries, saved
from rentloom.harvest.pages import with_page_fields
from rentloom.plans import queries as jobs
from rentloom.quality.queries import bronze_hard_gate
from rentloom.schemas import BRONZE_FIELDS, SCRAPED_FIELDS
from rentloom.sources import bronze
from rentloom.sources.queries import read_latest_bronze
from rentloom.sources.workspace import Workspace
from tests.comparing import assert_same_rows, run_sql, get_reference_sql
from tests.rows import (
    NOON,
    make_crawl_link,
    collect_by_key,
    cleaned,
    fetch,
    frame,
    link,
    read_report,
    write_tables,
)

# A synthetic listing page with unclosed and hidden elements.
PAGE_HTML = """<html><head><title>1 DH</title><script>var p = "</p>";</script></head><body>
<ul><li><a href="/fr/b_louer.htm">Suivant<li><a href="http://[broken">Retour</ul>
<h1>AB-CD-12 - Studio
   <b>calme</b></h1><!-- <p>2 DH</p> --><![odd]>
<span style="display: none">3 DH</span><p>4&nbsp;500 DH<p>L&#39;Oasis, Grandville
<div><span>85</span><br>Surface</div>"""


def simulate_crawl(
    pages: dict[int, list[str]], known_urls: set[str]
) -> list[tuple[int, str]]:
    visits, consecutive_known = [], 0
    for page_no in count(1):
        if not pages.get(page_no):
            return visits
        for url in dict.fromkeys(pages[page_no]):
            consecutive_known = consecutive_known + 1 if url in known_urls else 0
            if consecutive_known == 5:
                return visits
            if not consecutive_known:
                visits.append((page_no, url))


def test_crawl_traversal_matches_reference_loop(spark):
    rng = random.Random(2)
    crawls = {
        crawl: {
            page: [
                link(rng.randrange(30))
                for _ in range(rng.choice([0, 1, 3, 3, 6, 6, 9]))
            ]
            for page in range(1, 7)
        }
        for crawl in range(150)
    }
    anchors = [
        make_crawl_link(crawl, page, position, url)
        for crawl, pages in crawls.items()
        for page, urls in pages.items()
        for position, url in enumerate(
            [*urls, "https://listings.example/location_voiture.htm"], 1
        )
    ]
    history_df = frame(spark, "clean_annonces", [cleaned(n % 20) for n in range(25)])
    traversal_df = links.walk_crawls(
        frame(spark, "crawl_links", anchors * 2), history_df
    )
    assert sorted(map(tuple, links.links_to_fetch(traversal_df).collect())) == [
        (crawl, visit_no, *visit)
        for crawl, pages in crawls.items()
        for visit_no, visit in enumerate(
            simulate_crawl(pages, set(map(link, range(20)))), 1
        )
    ]


def test_visits_all_links_without_history(spark):
    anchors_df = frame(
        spark, "crawl_links", [make_crawl_link(1, 1, n, link(n)) for n in range(1, 9)]
    )
    assert links.links_to_fetch(links.walk_crawls(anchors_df, None)).count() == 8


def test_field_extraction_resolves_multiple_candidates(spark):
    elements = [
        ("h1", "Grand séjour"),
        ("p", "Caution de 9 000 DH"),
        ("div", "1 DH"),
        ("span", "4 500 DH"),
        ("p", "5 500 DH"),
        ("a", "Immobilier, Locations"),
        ("p", "Un, deux, trois"),
        ("span", " Port , Grandville "),
        ("div", "2\nChambres"),
        ("p", "3\n\nPièces"),
        ("div", "12\nSurface de la salle"),
    ]
    pages_df = frame(
        spark, "listing_pages", [fetch(1, elements), fetch(2) | {"elements": None}]
    )
    assert collect_by_key(with_page_fields(pages_df), "fetch_id", *SCRAPED_FIELDS) == {
        1: (
            "Grand séjour",
            "4 500 DH",
            "journalier",
            "Grandville",
            "Port",
            "12",
            "3",
            "",
            "",
            "",
        ),
        2: ("", "", "mensuel", *[""] * 7),
    }


def test_parse_page_extracts_visible_text():
    elements, _ = markup.parse_page("https://listings.example/fr/a.htm", PAGE_HTML)
    assert [element[:3] for element in elements] == [
        ("li", "Suivant", None),
        ("a", "Suivant", "https://listings.example/fr/b_louer.htm"),
        ("li", "Retour", None),
        ("a", "Retour", "http://[broken"),
        ("h1", "AB-CD-12 - Studio calme", None),
        ("p", "4\N{NO-BREAK SPACE}500 DH", None),
        ("p", "L'Oasis, Grandville", None),
        ("div", "85\nSurface", None),
        ("span", "85", None),
    ]


def test_extracts_page_fields_from_html(spark):
    pages_df = frame(
        spark, "pages", [{"page_id": 1, "html": PAGE_HTML}, {"page_id": 2}]
    )
    fields_df = with_page_fields(markup.with_elements(pages_df))
    assert collect_by_key(fields_df, "page_id", "titre", "quartier", "surface") == {
        1: ("Studio calme", "L'Oasis", "85"),
        2: ("", "", ""),
    }


def test_table_cells_are_parsed_as_separate_lines():
    [element], _ = markup.parse_page(
        None, "<div><table><tr><td>85</td><th><b>S</b>urface</div>"
    )
    assert element[1] == "85\nSurface"


def test_deeply_nested_page_preserves_text_in_linear_space():
    depth = 20_000
    elements, _ = markup.parse_page(
        None, "".join(f"<div>line {n}</i>" for n in range(depth))
    )
    first_lines = [text.split("\n")[0] for _, text, _, _ in elements]
    assert first_lines == [f"line {n}" for n in range(depth)]
    assert sum(len(text) for _, text, _, _ in elements) < 11 * depth
    assert (elements[0][3], elements[-2][3]) == (False, True)


def test_only_raw_text_and_irregular_tags_fall_back_to_stdlib_parser(monkeypatch):
    original_parse_starttag = HTMLParser.parse_starttag
    fallback_tags = []

    def spy_parse_starttag(parser: HTMLParser, start: int) -> int:
        end = original_parse_starttag(parser, start)
        fallback_tags.append(parser.get_starttag_text())
        return end

    monkeypatch.setattr(HTMLParser, "parse_starttag", spy_parse_starttag)
    markup.parse_page(None, f"{PAGE_HTML}<a href = x><p class='prix'><br/>")
    assert fallback_tags == ["<title>", "<script>", "<a href = x>"]


def test_fast_path_matches_stdlib_parser_on_malformed_html(monkeypatch):
    # Synthetic HTML fragments, many of them deliberately malformed.
    fragments = (
        "<a|<A|<p|<li|<ul|<div|<h1|<br|<span|<x:y|<script|<STYLE|<title|</a>|</P>|</div>|</ul >|"
        "</script>|</style>|</title>|</>|<!--|-->|<!x|<?|<|>|>|>|>|/>| />|/|=|'|\"| | |\n|\t|\v|\0|"
        "\xa0| hidden| HIDDEN=''| href| href=| href=/a/| HREF='b&amp;c'| href=\"d>e\"| href = f|"
        " href==g| style=display:none| style=''| id='href=h'| é=i|<p>|<li>|<a href=j>|&amp|&#1;|"
        "&#32;|&nbsp;|deux  mots|85"
    ).split("|")
    rng = random.Random(3)
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    actual = [markup.parse_page(None, page) for page in pages]
    monkeypatch.setattr(markup._PageLayout, "parse_starttag", HTMLParser.parse_starttag)
    assert actual == [markup.parse_page(None, page) for page in pages]


def test_collapses_only_html_source_whitespace():
    [element], _ = markup.parse_page(
        None, "<p>\ta  b<b>\fc\r\nd </b>&#1;<i></i>e&nbsp;&nbsp;f\vg\n"
    )
    assert element[1] == "a b c d e\xa0\xa0f\vg"


def attempt(page_id: int, html: str, page_no: int | None = None, **overrides) -> dict:
    page = {
        "page_id": page_id,
        "crawl_id": 7,
        "page_no": page_no,
        "fetched_at": NOON,
        "html": html,
    }
    return page | {"url": link(page_id)} | overrides


def test_extracts_rental_links_from_html(spark):
    anchors_df = saved.extract_result_anchors(
        frame(spark, "saved_pages", [attempt(1, PAGE_HTML, page_no=1)])
    )
    assert [tuple(row) for row in links.ordered_rental_links(anchors_df).collect()] == [
        (7, 1, "https://listings.example/fr/b_louer.htm", 1, 1)
    ]


def test_harvest_from_html_selects_correct_fetch_attempts(spark, tmp_path):
    def make_results_html(*listing_ids: int) -> str:
        return "".join(
            f"<li hidden><A HREF=/fr/appartement_a_louer_{n}.htm>" for n in listing_ids
        )

    pages = [
        attempt(101, make_results_html(9), 1, fetch_error="timeout"),
        attempt(102, f"<a href=/aide.htm>Aide</a><!-- {make_results_html(9)} -->", 1),
        attempt(103, make_results_html(1, 2, 3, 4), 1, fetch_error=""),
        attempt(104, make_results_html(5), 2),
        attempt(105, make_results_html(9), 2),
        *[attempt(n, "", 3) for n in (106, 107, 108)],
        attempt(109, make_results_html(9), 3),
        *[attempt(n, PAGE_HTML) for n in (1, 2, 4, 5, 9)],
        attempt(3, PAGE_HTML.replace("h1", "h2")),
        attempt(110, PAGE_HTML, url=link(4), fetch_error="refused"),
    ]
    data_dir = write_tables(tmp_path, saved_pages=pages, clean_annonces=[cleaned(2)])
    actual = collect_by_key(
        jobs.harvest_from_html(spark, data_dir), "lien", "visit_no", "titre", "surface"
    )
    assert actual == {
        link(1): (1, "Studio calme", "85"),
        link(5): (4, "Studio calme", "85"),
    }


def test_harvest_from_html_handles_null_empty_and_duplicate_pages(spark, tmp_path):
    results_html = "<a><a href><a href=''>" + "".join(
        f"<a href='{link(n)}'>" for n in (1, 2, 3)
    )
    result_pages = [attempt(101, None, 1), attempt(102, results_html, 1)]
    listing_pages = [
        attempt(1, None),
        attempt(2, ""),
        attempt(3, PAGE_HTML),
        attempt(4, PAGE_HTML, url=None),
    ]
    data_dir = write_tables(tmp_path, saved_pages=(result_pages + listing_pages) * 2)
    actual = collect_by_key(
        jobs.harvest_from_html(spark, data_dir), "lien", "visit_no", "titre"
    )
    assert actual == {link(3): (3, "Studio calme")}


def test_harvest_from_sample_html_matches_reference_sql_on_parsed_tables(
    spark, sample_data, tmp_path
):
    attempts = pq.read_table(f"{sample_data}/saved_pages.parquet").to_pylist()
    attempt_counts, anchors, pages = Counter(), {}, []
    for row in sorted(attempts, key=lambda row: (row["fetched_at"], row["page_id"])):
        elements, has_heading = markup.parse_page(None, row["html"])
        page_key = row["crawl_id"], row["page_no"]
        attempt_counts[page_key] += 1
        hrefs = [
            re.sub("^/(?!/)", f"{DEFAULTS.site}/", href)
            for _, _, href, _ in elements
            if href
        ]
        if row["page_no"] is None:
            texts = [
                {"tag": tag, "txt": txt} for tag, txt, _, _ in elements if has_heading
            ]
            pages.append(row | {"fetch_id": row["page_id"], "elements": texts})
        elif (
            attempt_counts[page_key] <= 3
            and not row["fetch_error"]
            and "louer" in "".join(hrefs)
        ):
            anchors.setdefault(
                page_key,
                [
                    make_crawl_link(*page_key, *indexed_href)
                    for indexed_href in enumerate(hrefs)
                ],
            )

    history = pq.read_table(f"{sample_data}/clean_annonces.parquet").to_pylist()
    crawl_links = chain.from_iterable(anchors.values())
    write_tables(
        tmp_path, crawl_links=crawl_links, listing_pages=pages, clean_annonces=history
    )
    expected = run_sql(get_reference_sql("harvest_to_bronze"), str(tmp_path))
    assert len(expected) > 100
    assert_same_rows(jobs.harvest_from_html(spark, sample_data), expected)


def test_harvest_writes_standard_bronze_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "VISITS_PER_FILE", 5)
    anchors = [
        make_crawl_link(crawl, 1, n, link(n)) for crawl in (1, 2) for n in range(1, 8)
    ]
    data_dir = write_tables(
        tmp_path, crawl_links=anchors, listing_pages=map(fetch, range(1, 8))
    )
    output_dir = tmp_path / "out"
    summary_df = jobs.harvest_to_staging(spark, data_dir, str(output_dir))
    assert collect_by_key(
        summary_df, "crawl_id", "records", "failed_rule", "staged"
    ) == {1: (7, None, 7)}

    first, second = (
        json.loads(path.read_text())
        for path in sorted(output_dir.glob("bronze/*/*/*/*/*"))
    )
    assert [record["lien"] for record in first + second] == [
        link(n) for n in range(1, 8)
    ]
    assert tuple(first[0]) == BRONZE_FIELDS and first[0]["error"] is None
    assert collect_by_key(
        read_latest_bronze(spark, str(output_dir)), "seq", "lien"
    ) == {1: link(6), 2: link(7)}
    assert collect_by_key(
        bronze_hard_gate(spark, str(output_dir)), "records", "passed"
    ) == {5: True, 2: False}
    assert jobs.staging_load(spark, str(output_dir)).count() == 7
    statuses = collect_by_key(
        read_report(spark, output_dir, "harvest_fill_rates"), "field", "status"
    )
    assert (statuses["prix"], statuses["surface"]) == ("ok", "critical")


def test_crawl_failing_validation_is_rejected_and_reports_warnings(
    spark, tmp_path, caplog
):
    elements = [
        ("h1", "Studio par jour"),
        ("p", "Dès 300 DH"),
        ("span", "Centre, Grandville"),
    ]
    tables = {
        "crawl_links": [make_crawl_link(1, 1, 1, link(1))],
        "listing_pages": [fetch(1, elements)],
    }
    output_dir = f"{tmp_path}/out"
    [summary] = jobs.harvest_to_staging(
        spark, write_tables(tmp_path, **tables), output_dir
    ).collect()
    assert (summary.failed_rule, summary.daily, summary.staged) == ("min_records", 1, 0)
    assert (
        read_report(spark, output_dir, "failed_crawls").first().failed_rule
        == "min_records"
    )
    assert read_report(
        spark, output_dir, "bronze_warnings"
    ).first().examples.bad_prix == ["Dès 300 DH"]
    assert "1 of the 1 harvested listings are daily rentals" in caplog.text


def test_extracts_all_links_and_headings_from_sample_pages(spark, sample_data):
    elements_df = queries.html_element_texts(spark, sample_data)
    counts = elements_df.select(
        F.count("href"), F.count_if(F.col("tag") == "h1")
    ).first()
    expected = run_sql(
        """SELECT sum(len(regexp_extract_all(html, '<a href=')))::INT AS links,
               count(*) FILTER (regexp_matches(html, '<h1>[^<]*[^<\\s]')) AS headings FROM pages""",
        sample_data,
    )
    assert list(counts) == list(expected.to_pylist()[0].values())


def test_approx_known_urls_stays_within_error_bounds(spark, sample_data, tmp_path):
    approx_df = queries.approx_known_urls(spark, sample_data, str(tmp_path))
    rows_by_url = collect_by_key(approx_df, "url")
    exact = run_sql(
        """SELECT href, count(DISTINCT crawl_id) AS crawls,
               EXISTS (FROM clean_annonces WHERE lien = href) AS known
           FROM crawl_links WHERE href IS NOT NULL GROUP BY href""",
        sample_data,
    ).to_pylist()
    assert collect_by_key(approx_df, "url", "crawls") == {
        row["href"]: row["crawls"] for row in exact
    }
    assert all(rows_by_url[row["href"]].maybe_known for row in exact if row["known"])
    false_positive_flags = [
        rows_by_url[row["href"]].maybe_known for row in exact if not row["known"]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)
    assert (
        Workspace(spark, root=str(tmp_path))
        .store("known_links")
        .read("bloom_filter")
        .count()
    )


def test_many_landed_files_are_read_with_bounded_task_count(spark, tmp_path):
    fields = [
        f"concat('é ', id) AS {name}" for name in BRONZE_FIELDS if name != "error"
    ]
    records_df = spark.range(400).selectExpr("id AS crawl_id", "1 AS visit_no", *fields)
    harvested_df = landing.land_harvest(
        Workspace(spark, root=str(tmp_path)), records_df, DEFAULTS.clock
    )
    assert len(harvested_df.inputFiles()) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    expected_df = bronze.parse_files(bronze.read_landed_files(spark, str(tmp_path)))
    expected = collect_by_key(expected_df, "file_path", "written_at", "records")
    assert len(expected) == 400
    assert (
        collect_by_key(harvested_df, "file_path", "written_at", "records") == expected
    )


def test_files_are_read_in_size_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(bronze, "BODY_BYTES_PER_BATCH", 4)
    for name in "abcde":
        (tmp_path / name).write_text(name * 2)
    file_index = pa.record_batch({"file_path": list("abcde")})
    batches = list(bronze._read_bodies(f"file:{tmp_path}", [file_index]))
    assert [len(batch) for batch in batches] == [2, 2, 1]
    actual = pa.Table.from_batches(batches).to_pydict()
    assert actual["body"] == [name.encode() * 2 for name in actual["file_path"]]
