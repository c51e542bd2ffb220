"""Tests for the page queries against a reference inliner, and for the page job on real files."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from quilate.errors import ConfigurationError, MissingInputError
from quilate.operators.images import inline_images
from quilate.operators.pages import find_pages, assign_output_paths
from quilate.plans.page_jobs import inline_pages, read_site
from quilate.queries import pages as queries
from quilate.queries.streams import stream_inline_images
from quilate.sources.tables import FILES_SCHEMA
from tests import plain_inliner
from tests.plain_inliner import ReferencePage, is_page
from tests.support import (
    to_multiset,
    get_physical_plan,
    read_table_rows,
    table,
    collect_tuples,
)


class Site:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.files = dict(read_table_rows(data_dir, "site_files"))
        self.pages = [
            ReferencePage(path, self.files) for path in self.files if is_page(path)
        ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def site(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return Site(request.getfixturevalue(request.param))


def test_img_refs(spark, site):
    expected = [ref for page in site.pages for ref in page.refs]
    assert to_multiset(queries.img_refs(spark, site.data_dir)) == to_multiset(expected)


def test_img_outcomes(spark, site):
    expected = [outcome for page in site.pages for outcome in page.outcomes]
    assert to_multiset(queries.img_outcomes(spark, site.data_dir)) == to_multiset(
        expected
    )


def test_html_normalize(spark, site):
    html_by_path = {
        page.path: plain_inliner.decode(site.files[page.path]) for page in site.pages
    }
    expected = [
        (path, plain_inliner.normalize(text)) for path, text in html_by_path.items()
    ]
    assert to_multiset(queries.html_normalize(spark, site.data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("query", [queries.html_inline_images, stream_inline_images])
def test_inlined_pages(spark, site, query):
    expected = [
        (
            page.path,
            page.output_path,
            page.html,
            page.count("success"),
            page.count("fail"),
        )
        for page in site.pages
    ]
    assert to_multiset(query(spark, site.data_dir)) == to_multiset(expected)


def test_inline_report(spark, site):
    expected = []
    for page in site.pages:
        successes = [
            src for _, _, src, status, _ in page.outcomes if status == "success"
        ]
        failures = {
            src: reason
            for _, _, src, status, reason in page.outcomes
            if status == "fail"
        }
        if successes or failures:
            expected.append((page.path, successes, list(failures.items())))
    assert to_multiset(queries.inline_report(spark, site.data_dir)) == to_multiset(
        expected
    )


def test_inline_summary(spark, site):
    counts = defaultdict(list)
    for page in site.pages:
        image_counts = [
            page.count(status, from_pos=1) for status in ("success", "fail", "skipped")
        ]
        for group_key in (None, "/".join(page.path.split("/")[:3])):
            counts[group_key].append((1, page.output_path is not None, *image_counts))
    expected = [
        (group_key, *map(sum, zip(*rows))) for group_key, rows in counts.items()
    ]
    assert to_multiset(queries.inline_summary(spark, site.data_dir)) == to_multiset(
        expected
    )


def test_asset_usage(spark, site):
    refs_by_asset = {path: Counter() for path in site.files if not is_page(path)}
    for path, _, _, _, target in (
        ref for page in site.pages for ref in page.refs if ref[4]
    ):
        refs_by_asset.setdefault(target, Counter())[path] += 1
    expected = []
    for path, refs_by_page in refs_by_asset.items():
        content = site.files.get(path)
        tag_count = refs_by_page.total()
        if content is None:
            state = "unreadable" if path in site.files else "missing"
            size = None
            payload_bytes = 0
        else:
            state = "used" if tag_count else "unused"
            size = len(content)
            payload_bytes = tag_count * 4 * ((size + 2) // 3)
        expected.append(
            (path, state, tag_count, len(refs_by_page), size, payload_bytes)
        )
    assert to_multiset(queries.asset_usage(spark, site.data_dir)) == to_multiset(
        expected
    )


def test_inline_images_is_idempotent(spark, awkward_dir):
    site = Site(awkward_dir)
    inlined_by_path = {
        page.path: page.html for page in site.pages if page.html is not None
    }
    pages_df = table(
        spark,
        FILES_SCHEMA,
        [(path, html.encode()) for path, html in inlined_by_path.items()],
    )
    reinlined_df = inline_images(
        pages_df, table(spark, FILES_SCHEMA, site.files.items())
    )
    assert dict(collect_tuples(reinlined_df.select("path", "html"))) == inlined_by_path


def test_output_path_is_null_when_all_candidate_paths_exist(spark):
    existing_paths = ["/x_ok.html", "/y_ok.html"]
    existing_paths += [f"/{stem}_ok_{n}.html" for stem in "xy" for n in range(2, 1001)]
    existing_paths.remove("/y_ok_999.html")
    pages_df = table(spark, FILES_SCHEMA, [("/x.html",), ("/y.html",), ("/x.HTML",)])
    output_paths = dict(
        collect_tuples(
            assign_output_paths(
                pages_df,
                table(spark, FILES_SCHEMA, [(path,) for path in existing_paths]),
            )
        )
    )
    assert output_paths == {
        "/x.html": None,
        "/y.html": "/y_ok_999.html",
        "/x.HTML": "/x_ok.HTML",
    }


@pytest.mark.parametrize(
    "requests, expected",
    [
        (["/"], 3),
        (["/a/", "/a/1.html", "/a"], 1),
        (["/a", "/ab"], 2),
        (["/A"], 0),
        ([], 0),
    ],
)
def test_requests_match_whole_path_segments(spark, requests, expected):
    files_df = table(
        spark,
        FILES_SCHEMA,
        [("/a/1.html",), ("/ab/2.HTM",), ("/a.html",), ("/a/b.png",)],
    )
    assert find_pages(files_df, requests).count() == expected


@pytest.fixture
def folder(tmp_path):
    contents = {
        "site/index.html": '<img src="img/año.png"><img src="gone.png"><img src="../private.key">',
        "site/img/año.png": "picture",
        "site/deep/er/_draft.HTM": '<img src="../../../shared/logo.gif">',
        "site/.empty.html": "",
        "shared/logo.gif": "logo",
        "private.key": "made up for the test",
    }
    root_dir = tmp_path / "un árbol"
    for name, text in contents.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_text(text, encoding="utf-8")
    return root_dir


def read_folder_contents(folder):
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_job_writes_outputs_next_to_originals_idempotently(
    spark, folder, tmp_path, caplog
):
    requests = ["/site", "/site/index.html", "/site/img/año.png", "/nowhere"]
    contents_before = read_folder_contents(folder)

    def run_job():
        files_df = read_site(spark, requests, ["/shared"], root=str(folder))
        return inline_pages(
            files_df, str(folder), f"{tmp_path}/work", requests, f"{tmp_path}/report"
        )

    report = run_job()
    contents_after = read_folder_contents(folder)
    assert (report.found, report.written) == (3, 3)
    assert contents_after == contents_before | {
        "site/index_ok.html": b'<img src="data:image/png;base64,cGljdHVyZQ==">'
        b'<img src="gone.png"><img src="../private.key">',
        "site/deep/er/_draft_ok.HTM": b'<img src="data:image/gif;base64,bG9nbw==">',
        "site/.empty_ok.html": b"",
    }
    assert "/nowhere does not exist" in caplog.text
    assert "/site/img/año.png is not an HTML file" in caplog.text

    report_text = "".join(
        p.read_text("utf-8") for p in Path(report.report_folder).glob("*.json")
    )
    assert "año" in report_text
    report_by_path = {
        page["path"]: page for page in map(json.loads, report_text.splitlines())
    }
    assert report_by_path["/site/index.html"] == {
        "path": "/site/index.html",
        "success": ["img/año.png"],
        "fail": {
            "gone.png": "File not found: /site/gone.png",
            "../private.key": "Outside the folders that images may come from: /private.key",
        },
    }

    (folder / "site/index_ok.html").unlink()
    assert run_job().written == 3
    assert read_folder_contents(folder) == contents_after


def test_read_and_write_errors_are_reported_without_failing_job(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/taken_ok.html").write_text("someone else's")
    pages = [("/taken.html", b"a"), ("/fine.html", b"b")]
    pages += [("/locked.html", None), ("/../up.html", b"")]
    report = inline_pages(
        table(spark, FILES_SCHEMA, pages), f"{tmp_path}/out", f"{tmp_path}/work"
    )
    assert (report.found, report.written) == (4, 1)
    output_contents = read_folder_contents(tmp_path / "out")
    assert output_contents == {"taken_ok.html": b"someone else's", "fine_ok.html": b"b"}
    assert dict(collect_tuples(report.outcomes.select("path", "src"))) == {
        "/taken.html": "(file write)",
        "/../up.html": "(file write)",
        "/locked.html": "(file read)",
    }


def test_job_raises_when_no_pages_are_found(spark, tmp_path):
    with pytest.raises(MissingInputError):
        inline_pages(
            table(spark, FILES_SCHEMA, [("/a.png", b"")]),
            str(tmp_path),
            f"{tmp_path}/work",
        )


def test_job_reports_oversized_page_and_rejects_work_dir_of_another_batch(
    spark, tmp_path
):
    files = [
        ("/big.html", b"<img src=a.gif src=a.gif>" * 2),
        ("/small.html", b"<img src=a.gif>"),
    ]
    files = table(spark, FILES_SCHEMA, [*files, ("/a.gif", b"dot")])
    job_dirs = f"{tmp_path}/out", f"{tmp_path}/work"
    report = inline_pages(files, *job_dirs, max_page_bytes=15)

    assert (report.found, report.written) == (2, 1)
    assert list(read_folder_contents(tmp_path / "out")) == ["small_ok.html"]
    reason = "Could not write output: its images would add 16 bytes"
    failures_df = report.outcomes.filter("status = 'fail'").select(
        "path", "src", "reason"
    )
    assert collect_tuples(failures_df) == [("/big.html", "(file write)", reason)]
    with pytest.raises(ConfigurationError):
        inline_pages(files, *job_dirs, requests=["/small.html"])


def test_highly_compressible_image_bytes_are_not_broadcast(spark, tmp_path):
    sites_df = spark.range(300).selectExpr(
        """stack(2, '/' || id || '/a.html', binary('<img src=logo.png><img src=logo.png>'),
                    '/' || id || '/logo.png', binary(repeat('x', 60000))) AS (path, content)"""
    )
    sites_df.write.parquet(str(tmp_path / "files"))
    files_df = spark.read.parquet(str(tmp_path / "files"))
    sizes_df = inline_images(find_pages(files_df), files_df).selectExpr(
        "length(html) > 160000", "inlined"
    )

    assert to_multiset(sizes_df.collect()) == {(True, 2): 300}
    assert "Broadcast" not in get_physical_plan(sizes_df)
