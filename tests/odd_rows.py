"""Small input tables covering edge cases.

All data is synthetic, including the pages, model responses, user profiles and malformed text.
"""

import copy
import json
import random
from datetime import UTC, datetime, timedelta

from hearthline.schemas import LISTING_COLUMNS

START_TIME = datetime(2024, 9, 23, tzinfo=UTC)
BASE_URL = "https://listings.example"

PRICES = [
    "£450,000",
    "Guide price £1.25m",
    "£450,000 - £475,000",
    "450000",
    "£450K",
    "£427,500",
    "£427,501",
    "£225,000",
    "POA",
    "£0",
    "",
    " ",
    None,
    "£1,200 pcm",
    "£5 million",
    "£2km",
    "1,,2",
    "£0.5",
    "£0.49",
    "-7.",
    "٣٤",
    "1.5.5k",
    "£1,000,000,000",
    "£1,000,000,000.5",
    "£1000.0000004m",
    "9" * 45,
    "0" * 45 + "12",
    "0.4" + "9" * 27,
    "3mé",
]
CHARGES = [
    "£1,800 per year",
    "£20.83 per MONTH",
    "£29 PCM",
    "£112.125 per quarter",
    "1k a quarter, billed monthly",
    "£0",
    "Peppercorn",
    "",
    None,
    "£100month",
    "0.041" + "6" * 24 + "7 pcm",
    "0.041" + "6" * 25 + " pcm",
    "£90m pcm",
]
ADDRESSES = [
    "7 Mill Lane, Northtown QG1",
    "7 Mill Ln, Northtown qg1",
    " 7 MILL LANE NORTHTOWN,QG1\n",
    "7 Mïll Läne, Northtown QG1",
    "07 Mill Lane, Northtown QG1",
    "Flat 1, 7 Mill Lane QG1",
    "Flat 17 Mill Lane QG1",
    "7 Mill Lane, Northtown Q2",
    "7 QG1",
    "7a QG1",
    "7🏡🏡 QG1",
    "a7bc QG1",
    "QG1",
    "Mill Lane\tQG1",
    "1 Road QGX1",
    "1 Road QG123",
    "1 Road ÉG1",
    "",
    None,
]
TEXT_VALUES_BY_FIELD = {
    "title": [
        "2 bed flat for sale",
        "Semi-Detached house",
        "STUDIO flat",
        "Island view",
        "Castle",
        "",
        None,
    ],
    "bedrooms": ["2", " 2 beds", "02", "Studio ", "studios", "100", "two", "", None],
    "bathrooms": ["1", "1.5", "2", "", None],
    "receptions": ["1", "0", "\n3", "", None],
    "epc_rating": ["C", "c ", "G", "H", "CD", "Exempt", "", None],
    "tenure": [
        "Leasehold",
        " leasehold (99 years)",
        "FREEHOLD",
        "Share of freehold",
        "Not freehold",
        "",
        None,
    ],
    "time_remaining_on_lease": [
        "79 years",
        "79.5 years",
        "124",
        "125 years",
        "0 years",
        "",
        None,
    ],
    "service_charge": CHARGES,
    "ground_rent": CHARGES,
    "council_tax_band": ["D", "band h", "Band  D", "BandD", "I", "TBC", "", None],
}

MESSAGE_VALUES = [
    None,
    b"",
    b" ",
    b"oops",
    b"null",
    b"42",
    b"[]",
    b"{}",
    b'[{"link":"a"}]',
    b'"{\\"link\\":\\"a\\"}"',
    b'{"link":"a",',
    b'{"link":"a","price":"\\q}',
    b'{"link":"a","pictures":[x],"price":"1"}',
    b'{"link":"a","price":NaN}',
    b'{"link":"a","title":"line\nbreak"}',
    b'{"link":"a","pictures":["u"',
    b'{"LINK":"a"}',
    b'{"link":""}',
    b'{"link":" "}',
    b"{'link':'quoted','title':'say \"hi\"'}",
    b'{"link":"trailed"} sent',
    b'{"link":"first"}{"link":"second"}',
    b'{"link":"bytes\xff","price":"\xa3147,500"}',
    b'{"link":"a","link":"repeated","price":"1","price":null}',
    b'{"link":"typed","price":12.50,"bedrooms":2,"tenure":["x", 1],"title":{"z": true, "a": null},"ground_rent":false}',
    b'{"link":"mixed","pictures":["u",1,[2],{"b":1,"a":2},"u",""]}',
    b'{"link":"holed","pictures":["u",null]}',
    b'{"link":"worded","pictures":"[\\"u\\"]","price":"1"}',
    b'{"link":"nested","pictures":{"link":"inner"},"price":"2"}',
    b'{"link":"unlisted","pictures":["u",null],"pictures":5}',
    b'{"link":"relisted","pictures":5,"pictures":["u"]}',
    b'{"link":"blank","pictures":"","price":""}',
    b'{"link":"flag","unread_text":"x"," padded ":1,"":2}',
    b'{"link":"inner repeat","extra":{"a":1,"a":{"b":2}},"price":"3"}',
    b'{"link":7,"pictures":[]}',
    json.dumps({"link": "é" * 32_767 + "x"}).encode(),
    json.dumps({"link": "é" * 32_768}).encode(),
    json.dumps(
        {"link": "long", "title": 'a"' * 50_000, "price": "1," * 50_000}
    ).encode(),
]


def make_timestamp(**offset):
    return START_TIME + timedelta(**offset)


def make_message(offset, value, timestamp=START_TIME, partition=0):
    encoded = json.dumps(value).encode() if isinstance(value, dict) else value
    envelope = {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "properties",
        "time_type": 0,
    }
    return envelope | {"msg_value": encoded, "msg_time": timestamp}


def make_card(
    href, title="<h2>2 bed <b>flat</b> &amp; garden</h2>", classes="card dkr2t83"
):
    return f'<div class="{classes}"><a href="{href}">{title}</a><address> 7 Mill<br>&nbsp;Lane</address></div>'


def make_search_page(*cards):
    return f'<main><div data-testid="regular-listings">{"".join(cards)}</div></main>'


GALLERY_HTML = (
    '<section aria-labelledby="listing-gallery-heading"><picture>'
    '<source type="image/webp" srcset="/1024/a.webp 1024w, /480/a.webp 480w"><img></picture></section>'
)
DETAILS_BLOCK_HTML = (
    '<div class="_14bi3x331"><p>£450,000</p><address>7 Mill Lane</address>'
    "<li>2 beds</li><li>Tenure: Freehold</li></div>"
)
FLOOR_PLAN_HTML = '<div data-testid="floorplan-thumbnail-0"><picture><source srcset="plan.png 480w"></picture></div>'


def make_detail_page(
    gallery=GALLERY_HTML, block=DETAILS_BLOCK_HTML, plan=FLOOR_PLAN_HTML
):
    return f'<main><div data-testid="listing-details-page">{gallery}{block}{plan}</div></main>'


def response(text):
    text = json.dumps(text) if isinstance(text, dict) else text
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


EDGE_CASE_DETAIL_PAGES = [
    None,
    "",
    "plain text",
    make_detail_page(gallery=""),
    make_detail_page(block=""),
    make_detail_page(plan=""),
    GALLERY_HTML
    + DETAILS_BLOCK_HTML
    + FLOOR_PLAN_HTML
    + make_detail_page(GALLERY_HTML.replace("picture>", "video>"), "", ""),
    f"<!-- {make_detail_page()} --><script>'{make_detail_page()}'</script><style>{make_detail_page()}</style>",
    make_detail_page()
    .replace("<div", "<DIV")
    .replace("data-testid", "DATA-TESTID")
    .replace('"', "'"),
    make_detail_page().replace("listing-details-page", "Listing-Details-Page"),
    make_detail_page().replace("listing-details-page", "listing&#45;details-page"),
    make_detail_page(plan=FLOOR_PLAN_HTML.replace("plan.png 480w", "a.png, b.png 2x")),
    make_detail_page(plan=FLOOR_PLAN_HTML.replace("plan.png", " plan.png")),
    make_detail_page(
        plan=FLOOR_PLAN_HTML.replace("<source", '<source type="image/png"><source')
    ),
    make_detail_page(
        plan=FLOOR_PLAN_HTML.replace("<picture>", "<picture></picture><picture>")
    ),
    make_detail_page(plan='<div data-testid="floorplan-thumbnail-0"></div>'),
    make_detail_page(block=DETAILS_BLOCK_HTML.replace("_14bi3x331", "_14bi3x331 v2")),
    make_detail_page(block='<div class="_14bi3x331"> </div>'),
    make_detail_page(
        block=f"<article>{DETAILS_BLOCK_HTML.removesuffix('</div>')}tail</article>after"
    ),
    make_detail_page(plan="").removesuffix("</div></div></main>") + "cut off",
    make_detail_page(
        gallery='<section aria-labelledby="listing-gallery-heading"><picture><source type=webp srcset=/f1024e.webp>'
        '<source type="image/WEBP" srcset="/1024/b"><source srcset="/1024/c"><source type="image/webp">'
        '<picture><source type="a/b/webp" title="a > b" srcset="/1024/d?x=1&amp;y=2,/e"/></picture>'
        '<source type="image/webp" srcset=" /1024/g">'
        '<source type="image/webp" srcset="/480/h 1024w, /1024/h"></section>'
    ),
    make_detail_page(
        block='<div class="_14bi3x331"><b>Ground rent:</b> <i>£5</i><p>Deposit: £9</p><p>£ 1</p></span>'
        "<p>Offers&nbsp;over\n&pound;1m</p><address>1 <b>High</b><!-- x -->St<script>no</script></address>"
        "<li>STUDIO<li>3 beds<li>2 BATHS<li>1 reception room<li>EPC RATING:C"
        "<li>1 < 2 \u2028 3<li>Tenure:</li><li>Council tax band:</li></div>"
    ),
    make_detail_page(
        block='<div class="_14bi3x331"><p>Price:</p><p>poa</p><p>£1</p><div>Tenure : x</div></div>'
    ),
]
UNEXPECTED_ATTRIBUTES = {"garden": True, "rooms": [1, None], "parking": None, "é": "£1"}
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "<html>gateway</html>",
    "{}",
    '{"candidates": []}',
    '{"candidates": [{"index": 0}]}',
    response(7),
    response({"price": "1"}) + " trailing",
    response({"price": "1"}).replace(
        '{"candidates"', '{"note": 1, "note": 2, "candidates"'
    ),
    json.dumps({"candidates": [{"content": {"parts": [{"text": {"price": "1"}}]}}]}),
    json.dumps({"candidates": [{"content": {"parts": [{"text": "{}"}, 5]}}, "later"]}),
    *map(
        response,
        [
            "prose",
            "",
            "null",
            "[{}]",
            '"{}"',
            " 5 ",
            "{'price': '1'}",
            '{"price": "1"} more',
            '{"price": "1"}]',
        ],
    ),
    *map(
        response,
        [
            '{"price": NaN}',
            '{"a": 1}, {"b": 2}',
            '```\n{"price": "1"}\n```',
            '```JSON\n{"price": "1"}\n```',
        ],
    ),
    response('```json\n{"price": "1", "price": "£2 ✓", "Price": 3}\n``` \n'),
    response(
        {
            "address": "",
            "title": None,
            "bedrooms": 2,
            "service_charge": {"z": 1.5, "a": [True]},
        }
    ),
    response({"address": None, "floor_plan": "model.png"} | UNEXPECTED_ATTRIBUTES),
    *map(
        response,
        [
            {"link": None},
            {"link": "a"},
            {"pictures": ""},
            {"pictures": [None]},
            {"pictures": ["x", 1]},
        ],
    ),
]
STATUS_SEQUENCES = [
    {1: 503, 2: None, 3: 200},
    {1: 503, 2: 503, 3: 503, 4: 200},
    {1: 429, 2: 200},
    {1: 200, 2: 500},
    {2: 200},
    {1: None},
    {0: 200, 5: 200},
    {1: 503, 3: 400},
    {},
]


def _make_crawl_tables():
    valid_body = response(
        {
            "price": "£450,000",
            "address": "7 Mill Lane",
            "bedrooms": "2",
            "tenure": " freehold\t",
        }
    )
    cases = [(html, {1: 200}, valid_body) for html in EDGE_CASE_DETAIL_PAGES]
    cases += [
        (make_detail_page(plan=FLOOR_PLAN_HTML * (i % 2)), {1: 200}, body)
        for i, body in enumerate(EDGE_CASE_RESPONSE_BODIES * 2)
    ]
    cases += [
        (make_detail_page(), statuses, valid_body) for statuses in STATUS_SEQUENCES
    ]
    runs = []
    search_pages = []
    detail_pages = []
    replies = []

    def add_run(*pages, finished=True):
        run_id = 2**40 - len(runs)
        started_at = make_timestamp(hours=9 * (len(runs) // 2))
        finished_at = started_at + timedelta(seconds=61.5) if finished else None
        runs.append(
            {
                "run_id": run_id,
                "location_id": len(runs) % 9,
                "started_at": started_at,
                "finished_at": finished_at,
            }
        )
        for page_num, html in pages:
            fetch = {
                "run_id": run_id,
                "url": "search",
                "fetched_at": started_at,
                "html": html,
            }
            search_pages.append(
                {"search_id": len(search_pages), "page_num": page_num} | fetch
            )

    def add_detail(href, html=make_detail_page(), statuses=None, body=valid_body):
        detail_id = len(detail_pages)
        fetched_at = runs[-1]["started_at"]
        detail_pages.append(
            dict(
                detail_id=detail_id,
                run_id=runs[-1]["run_id"],
                url=BASE_URL + href,
                fetched_at=fetched_at,
                html=html,
            )
        )
        for attempt, status in ({1: 200} if statuses is None else statuses).items():
            sent_at = fetched_at + timedelta(
                seconds=(0, 60, 60.000001, -0.000001, 5)[detail_id % 5]
            )
            reply = dict(
                sent_at=sent_at,
                http_status=status,
                latency_ms=status and detail_id,
                body=status and body,
            )
            replies.extend(
                [{"detail_id": detail_id, "attempt": attempt} | reply]
                * (1 + detail_id % 2)
            )

    # Put each case on its own search page, between two valid cards, so that cases cannot mask each other.
    for batch_start in range(0, len(cases), 5):
        batch = list(enumerate(cases[batch_start : batch_start + 5], 1))
        add_run(
            *[
                (
                    page,
                    make_search_page(
                        make_card("/hot"),
                        make_card(f"/{batch_start % 15}-{page}"),
                        make_card("/after"),
                    ),
                )
                for page, _ in batch
            ]
        )
        add_detail("/hot", html=None)
        add_detail("/hot")
        add_detail("/after")
        for page, case in batch:
            add_detail(f"/{batch_start % 15}-{page}", *case)

    # A crashed run whose results end on its second page.
    results_page = make_search_page(make_card("/hot"))
    add_run(
        (1, results_page),
        (2, "<p>No more homes</p>"),
        (3, results_page),
        (4, None),
        finished=False,
    )
    add_detail("/hot")

    # Missing, unplanned and duplicate fetches. The latest fetch takes precedence even if it failed.
    add_run(
        (0, "<p>wait</p>"),
        (1, results_page),
        (1, None),
        (3, make_search_page()),
        (4, "<p>wait</p>"),
        (4, results_page),
        (6, results_page),
    )
    add_detail("/hot")
    add_detail("/hot", html=None)

    # Markup that only resembles a card, nested cards, and cards with missing fields.
    non_matching_cards = (
        make_card("/x", classes="dkr2t83x") + f"<!--{make_card('/y')}-->"
    )
    noisy_page = (
        make_card("/outside")
        + make_search_page(non_matching_cards, make_card("/hot"))
        + results_page
    )
    unclosed_card_page = make_search_page(
        make_card("/hot").removesuffix("</div>"),
        make_card("/none?a=1&amp;b=2"),
        make_card("/hot"),
    )
    add_run(
        (1, noisy_page),
        (2, unclosed_card_page),
        (
            3,
            make_search_page(
                make_card("/hot", title=""), make_card("/hot").replace("href", "name")
            ),
        ),
    )
    add_detail("/hot")

    # A run without pages, and a page without a run.
    add_run()
    search_pages.append(search_pages[0] | {"search_id": -1, "run_id": 5})
    return {
        "crawl_runs": runs,
        "search_pages": search_pages,
        "detail_pages": detail_pages,
        "model_replies": replies,
    }


def _make_listing(rng, link):
    use_typical_values = rng.random() < 0.5
    listing = {
        name: values[0] if use_typical_values else rng.choice(values)
        for name, values in TEXT_VALUES_BY_FIELD.items()
    }
    pictures = [f"p{rng.randrange(400)}" for _ in range(rng.randrange(3))]
    return listing | {
        "link": link,
        "price": (
            rng.choice(PRICES)
            if rng.random() < 0.5
            else f"£{rng.randrange(20, 60) * 10},000"
        ),
        "address": rng.choice(ADDRESSES[:4] if use_typical_values else ADDRESSES),
        "pictures": rng.choice(
            [None, [], pictures, pictures * 2, ["stock", *pictures], [*pictures, ""]]
        ),
        "floor_plan": rng.choice([None, "", f"p{rng.randrange(900)}"]),
    }


def _make_stored_listings(rng):
    """Build random listings, link variants, a long relisting chain, and boundary cases for the stock photo threshold."""
    links = [f"l{i}" for i in range(20, 240)]
    links += ["l20/", " l20?ref=1#x", "l20//#a?b", "L20", "?a", "/", "\uffff", "🏡"]
    listings = [_make_listing(rng, link) for link in links]
    listings += [
        {"link": f"chain{step * 7 % 45}", "pictures": [f"c{step}", f"c{step + 1}"]}
        for step in range(45)
    ]
    listings += [
        {"link": f"on{size}-{i}", "pictures": [None, f"on{size}"]}
        for size in (20, 21)
        for i in range(size)
    ]
    listings += [
        {"link": f"price{i}", "price": price} for i, price in enumerate(PRICES)
    ]
    return [dict.fromkeys(LISTING_COLUMNS) | listing for listing in listings]


def _make_listing_messages(rng):
    """Build listing histories with a hot key, timestamp ties, week-boundary timestamps and redelivered messages."""
    events = [
        (value, make_timestamp(hours=i)) for i, value in enumerate(MESSAGE_VALUES)
    ]
    for link in ["hot"] * 12 + [f"l{i}" for i in range(40)]:
        listing = _make_listing(rng, link)
        for _ in range(rng.randrange(1, 12)):
            changed_column = rng.choice(["price", "price", *LISTING_COLUMNS])
            listing = listing | {
                changed_column: _make_listing(rng, link)[changed_column]
            }
            events.append(
                (
                    listing,
                    make_timestamp(
                        days=3.5 * rng.randrange(24),
                        microseconds=rng.choice([0, 0, 1, -1]),
                    ),
                )
            )
    events += [
        ({"link": "lonely", "price": price}, make_timestamp(days=day))
        for price, day in (("100", 700), ("200", 707), ("401", 714))
    ]
    events.append(({"link": "hot", "pictures": [None]}, make_timestamp(days=800)))
    events.append(
        (
            {"link": "early", "address": "Z1"},
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        )
    )
    offsets = rng.sample(range(2**33, 2**33 + len(events) + 20), len(events))
    messages = [
        make_message(offset, value, timestamp, rng.randrange(3))
        for offset, (value, timestamp) in zip(offsets, events)
    ]
    return [*messages, *rng.choices(messages, k=60), make_message(0, None, partition=9)]


def _make_snapshot_files(rng, stored_listings):
    texts = [
        "[]",
        " [ ]\n",
        "",
        "{}",
        '{"link": "a"}',
        '[{"link": "a"}',
        '[{"link": "a"}] x',
        "[{'link': 'a'}]",
        '"[]"',
    ]
    texts += [
        '[{"link": "a"}, null]',
        '[{"link": "a"}, 1]',
        '[{"link": "a"}, "{}"]',
        '[{"link": "a"}, ""]',
        '[[{"link": "a"}]]',
    ]
    texts += [
        '[{}, {"link": ""}, {"link": "l21", "pictures": [null]}, {"link": 5, "pictures": "x", "price": 1.50}]'
    ]
    for _ in range(14):
        records = [
            _make_listing(rng, f"l{rng.randrange(15, 25)}") for _ in range(8)
        ] + rng.sample(stored_listings, 3)
        texts.append(json.dumps(records, indent=4, ensure_ascii=False))
    timestamps = [
        "01-06-2024_00-00-00",
        "31-05-2024_23-59-59",
        "29-02-2024_12-00-00",
        "29-09-2024_03-00-00",
    ]
    file_names = [f"listings_data_{rng.choice(timestamps)}.json" for _ in texts]
    invalid_timestamps = [
        "latest",
        "31-06-2024_10-00-00",
        "01-06-2024_24-00-00",
        "1-6-2024_10-00-00",
        "01-06-2024_10-00-60",
    ]
    file_names += [
        f"listings_data_{timestamp}.json" for timestamp in invalid_timestamps
    ] + [f"{timestamps[0]}.json\n", f"{timestamps[0]}.json"]
    return [
        {
            "snapshot_id": -i,
            "location_id": i % 2,
            "file_name": file_name,
            "file_text": texts[min(i, len(texts) - 1)],
        }
        for i, file_name in enumerate(file_names)
    ]


PROFILE = {
    "name": {"first": "Zoë", "last": "Nullson"},
    "gender": "female",
    "location": {
        "street": {"number": 12, "name": "Mill Lane"},
        "city": "Northtown",
        "state": "Westshire",
        "country": "Utopia",
        "postcode": 123,
    },
    "email": "null@mail.example",
    "login": {"username": "zoe"},
    "dob": {"date": "1990-03-07T10:00:00.000Z"},
    "phone": "",
    "registered": {"date": "2020-03-07T09:00:00.000Z"},
    "picture": {"medium": "m.jpg"},
}
ABSENT = object()


def make_profile_json(path, value, username="zoe"):
    node = profile = copy.deepcopy(PROFILE | {"login": {"username": username}})
    *parents, leaf = path.split(".")
    for key in parents:
        node = node[key]
    node[leaf] = value
    if value is ABSENT:
        del node[leaf]
    return json.dumps({"results": [profile]})


def make_user_response(request_id, body, seconds=5):
    return dict(
        request_id=request_id,
        feed_run_id=1,
        run_started_at=START_TIME,
        requested_at=make_timestamp(seconds=seconds),
        body=body,
    )


def _make_user_responses():
    valid_body = json.dumps({"results": [PROFILE]})
    bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body + " x",
        valid_body.replace('"', "'"),
        "[]",
        "null",
        json.dumps(valid_body),
    ]
    results = [
        [],
        None,
        PROFILE,
        [None],
        [[PROFILE]],
        [json.dumps(PROFILE)],
        json.dumps([PROFILE]),
        [{}],
        [PROFILE, 5],
    ]
    bodies += [json.dumps({"results": value}) for value in results]
    bodies += [
        valid_body.replace('"gender"', duplicate_field + ', "gender"')
        for duplicate_field in ('"gender": 1', '"name": "x"', '"name": null')
    ]
    bodies += [
        valid_body.replace('"name"', '"name": 5, "name"', 1),
        valid_body.replace("email", "Email"),
    ]
    overrides = [
        (path, value)
        for path in ("name.last", "location.street", "location.city", "picture")
        for value in (ABSENT, None)
    ]
    overrides += [
        ("name", json.dumps(PROFILE["name"])),
        ("name", " " + json.dumps(PROFILE["name"])),
        ("name", [PROFILE["name"]]),
    ]
    overrides += [
        ("location.postcode", value) for value in ("01", None, 1.5, True, ["a"], "{")
    ]
    overrides += [("login.username", value) for value in ("ZOE", "", None, 7)] + [
        ("location.country", None),
        ("dob", ""),
    ]
    overrides += [
        ("dob.date", birth_date)
        for birth_date in (
            "1990-03-08",
            "2000-02-29",
            "1990-02-30",
            "1990-3-7",
            "2021-01-01",
            "2020-03-07",
            None,
        )
    ]
    overrides += [("phone", {"z": 1, "a": None})]
    bodies += [
        make_profile_json(path, value, f"user{i}")
        for i, (path, value) in enumerate(overrides)
    ]
    responses = [make_user_response(i, body) for i, body in enumerate(bodies)]
    responses += [
        make_user_response(-1 - i, valid_body, seconds)
        for i, seconds in enumerate((0, 180, 180.000001, -0.000001))
    ]
    return responses + responses[::3]


def make_edge_case_tables():
    rng = random.Random(7)
    stored_listings = _make_stored_listings(rng)
    locations = [
        ("a", "St Mary's & Côte ~*._-+%"),
        ("a", " a "),
        ("b c", "🏡"),
        ("", "x"),
        (None, "x"),
        ("d", ""),
        ("e", None),
    ]
    return _make_crawl_tables() | {
        "search_locations": [
            dict(location_id=i, slug=slug, place_name=name)
            for i, (slug, name) in enumerate(locations)
        ],
        "stored_listings": stored_listings,
        "listing_messages": _make_listing_messages(rng),
        "snapshot_files": _make_snapshot_files(rng, stored_listings),
        "user_responses": _make_user_responses(),
    }
