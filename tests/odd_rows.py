"""Synthetic edge-case rows for every table. Malformed values are intentional."""

from datetime import date
from math import inf, nan

COMMENTS = [
    {
        "body": "Not SPLENDID... never, dreadful; no no splendid",
        "author": "",
        "created_utc": 0,
        "score": 2**31 - 1,
    },
    {
        "body": "splendid not",
        "author": " padded ",
        "created_utc": -1,
        "score": -(2**31),
    },
    {
        "body": "halfscored splendid_ splendid",
        "author": "\N{GRINNING FACE}",
        "created_utc": 253402300799,
    },
    {"body": None, "author": None, "created_utc": 253402300800, "edited": ""},
    {
        "body": "dreadful " * 3000,
        "author": "\N{FULLWIDTH LATIN SMALL LETTER A}",
        "created_utc": 2**63 - 1,
        "score": 0,
    },
]

JSON_LINES = [
    '{"author":"a,b","body":"x,\\ny\\r\\u00e9 \\"q\\": 1","link_id":"l",'
    '"score":"-7","created_utc":"+12","edited":true}',
    '{"author":"a","body":"not,splendid","link_id":"l","score":2147483648,"created_utc":1.0,"edited":1.50}',
    '{"author":"a","body":"","link_id":"","score":" 5","controversiality":true,"edited":"true","parent_id":12}',
    ' { "body" : "b" , "author" : "first" , "author" : "last", "link_id" : "l", "x" : {"score": [1, -2e3]} } ',
    '{"author":"a","body":":starts and ends:","link_id":"l","created_utc":99999999999999999999}',
    '{"author":5,"body":"b","link_id":"l"}',
    '{"author":"a","body":{"text":"b"},"link_id":"l"}',
    '{"author":"a","body":"b","link_id":"l"} trailing',
    '{"author":"a","body":"b","link_id":"l"}]',
    '{"author":"a","body":"b","link_id":"l"},{"author":"a","body":"b","link_id":"l"}',
    '[{"author":"a","body":"b","link_id":"l"}]',
    "{'author':'a','body':'b','link_id':'l'}",
    '{"author":"a","body":"b","link_id":"l","score":01}',
    '{"author":"a","body":"b","link_id":"l","score":NaN}',
    '{"author":"a","body":"b","link_id":"l","edited":"bad \\x escape"}',
    '{"Author":"a","body":"b","link_id":"l"}',
    "   ",
]
CSV_LINES = [
    '#a,"quoted \\" text,+1,-0,,,, l ,p,007',
    ",,,,,,,,,",
    '"a,b",c,1,0,False,,,l,p,1',
    "a,b,1,0,False,,,l,p,2147483648",
    "a,b, 1,0,False,,,l,p,1",
    "a,b,1.0,0,False,,,l,p,1",
    "a,b,\N{ARABIC-INDIC DIGIT THREE},0,False,,,l,p,1",
    'a,carriage\rreturn,1,0,"",,,l,p,1',
    "a,b,1,0,False,,,l,p,1,",
]
XML_LINES = [
    "<item><id> p-55501 </id><title>Silk &amp; <![CDATA[<b>&amp;</b>]]> silk</title><title>second</title></item>",
    '  <item lang="en"><g:price>0 INR</g:price><id>P-55501</id><g:color>RED</g:color><g:size/></item> ',
    "<item><id>p-55502</id><g:price>1234567890123456789 INR</g:price><g:material>silk</g:material></item>",
    "<item><id>p-55503</id><g:sale_price>999999999999999999 INR</g:sale_price><g:pattern>a.b `c`</g:pattern></item>",
    "<item><id>p-55504</id><price>5 INR</price><g:pattern>id</g:pattern></item>",
    "<item><id>p-55505</id></item>",
    "<item><id>p-55506</id><title>a & b</title></item>",
    "<item><id>p-55507</id></item><item><id>p-55508</id></item>",
    "<item><id>p-55509</id></item> trailing",
    "<item><id>p-55510</id><title>open</item>",
    "<items><id>p-55511</id></items>",
    "<item></item>",
    "<item/>",
]
ARTICLE_LINES = [
    " +77 |two fields",
    "77|a  b |x|y||z|2017-03-12T02:30:00+5:30,,",
    '"78"|t|2017-02-30 10:00:00',
    "-79|t|Nested nested term|2017-11-05 24:00:00",
    "80|t|d|2017-11-05 10:00:60",
    "81|t|d| 2017-11-05 10:00:00",
    "9223372036854775808|t|d|x",
    "1.0|t|d|x",
    "82",
]
FEEDS = {
    "comment_json": JSON_LINES,
    "comment_csv": CSV_LINES,
    "product_feed": XML_LINES,
    "article_file": ARTICLE_LINES,
}

PHRASES = [
    "p-1234567890",
    "12345 under 500",
    "\N{NO-BREAK SPACE}red\N{NO-BREAK SPACE}silk\n",
    "net 5 5",
    "discount above 0",
    "sale under " + "9" * 30,
    "more or less 7",
    "men's she",
    "a very long phrase about shirts and skirts that is longer than one machine word, in red",
]

VISITS = [
    {
        "device": '{"browser": "Coc Coc", "Browser": "x", "a.b `c`": "", "n": 1.50, "e": -1E+3, "z": null}',
        "totals": '{"transactionRevenue": 2.5e6, "hits": 3}',
        "traffic_source": '{"a": {"b": 1, "c": {"d": [1.0, "x: y", {"e": null}]}}, "a_b": "last", "l": [ 1, "2" ]}',
        "visit_start_time": 1489285800,
    },
    {
        "device": '{"browser": "(not set) x", "text": "{\\"inner\\": 1}", "twice": 1, "twice": 2}',
        "geo_network": '{"country": "A"} x',
        "totals": '{"transactionRevenue": "-5"}',
        "traffic_source": '{"source": "Finance.Example", "adContent": "Big PlaceMemnt", "empty": {}}',
        "visit_start_time": -5,
    },
    {
        "device": "[1]",
        "geo_network": "",
        "totals": '{"transactionRevenue": "NaN"}',
        "traffic_source": "null",
    },
    {
        "totals": '{"inner": {"transactionRevenue": "5"}}',
        "visit_start_time": 2**62,
        "dataset": "other",
    },
]

PAPERS = [
    (
        1,
        900,
        date(2001, 1, 1),
        "a b b",
        "A. Lee, a lee,,",
        "['1', '0002', '99999999999999999999', '3', '3', '7']",
    ),
    (2, 900, date(2002, 1, 1), "b a", "A-LEE", "[]"),
    (3, None, None, "!!!", None, "['1']"),
    (4, 900, date(2002, 1, 1), "\N{GRINNING FACE} tide c", " , ", "['2']"),
    (5, 900, date(2003, 1, 1), None, "", None),
    (6, 900, date(2004, 1, 1), 'diet\t"quoted"\r\nline', "x", None),
    (7, 900, date(2005, 1, 1), "diet", "x", None),
]

LEADS = [
    {
        "gender": "",
        "dob": "01/01/69",
        "lead_creation_date": "31/12/68",
        "city_code": "CT007",
        "approved": 1,
    },
    {
        "gender": " Male",
        "dob": "1/1/70",
        "lead_creation_date": "29/02/17",
        "city_code": "CTx",
        "approved": 2,
    },
    {
        "monthly_income": inf,
        "loan_amount": nan,
        "interest_rate": -inf,
        "emi": 0.0,
        "source_category": "a",
    },
    {
        "monthly_income": 0.0,
        "existing_emi": 0.0,
        "loan_amount": 5.0,
        "emi": 0.0,
        "approved": 0,
        "city_code": "",
    },
    {
        "source_category": "x.`y`",
        "primary_bank_type": "",
        "loan_amount": 7.0,
        "lead_source": 'a,"b"\nc',
    },
    {
        "source_category": "a",
        "primary_bank_type": "P",
        "loan_amount": 1.0,
        "city_code": "CT99999999999",
    },
]

MACHINES = [
    {
        "disk_mb": nan,
        "screen_inches": inf,
        "platform": None,
        "has_detections": 1,
        "smart_screen": "others",
    },
    {
        "disk_mb": -inf,
        "platform": "lone",
        "os_branch": "a.b `c`",
        "ram_mb": 2**31 - 1,
        "has_detections": 0,
    },
    {"platform": "DESK10", "product_name": "", "has_detections": 2},
    {"platform": "unseen", "core_count": -(2**31)},
]

TEXTS = [
    {
        "corpus": "tweet",
        "body": "Not splendid!\tCan't\N{NO-BREAK SPACE}dread_ful? ... 3.5 x",
        "sentiment_label": 1,
    },
    {"corpus": "tweet", "body": None, "sentiment_label": 2},
    {"corpus": "passage", "body": "!?", "author": "QOV"},
    {"corpus": "talk", "body": " ".join(f"w{i % 170}" for i in range(400)), "toxic": 1},
    {"corpus": "talk", "body": 'a "quoted",\r\nbroken line\\'},
    {"corpus": "lone", "body": "aa bb aa"},
]

LEXICON = [
    {
        "word": "splendid",
        "polarity": 0.9,
        "subjectivity": 0.5,
        "word_lists": ["positive"],
        "pos_tag": "jj",
    },
    {
        "word": "dreadful",
        "polarity": -1.0,
        "subjectivity": 1.0,
        "word_lists": ["negative", None],
        "pos_tag": "A.B",
    },
    {
        "word": "halfscored",
        "polarity": 0.3,
        "word_lists": [],
        "vector_text": " ".join(["NaN"] + ["1"] * 39),
    },
    {
        "word": "cant",
        "word_lists": ["negative"],
        "vector_text": " ".join(["1e-1"] * 41),
    },
    {"word": "w1", "word_lists": [], "vector_text": " ".join(["1e-1"] * 40)},
]

FIRST_ID = 9_000_000_000


def _assign_ids(key, rows, as_text=False, **defaults):
    return [
        {**defaults, key: str(n) if as_text else n, **row}
        for n, row in enumerate(rows, start=FIRST_ID)
    ]


EDGE_CASE_ROWS = {
    "forum_comments": 2
    * _assign_ids("comment_id", COMMENTS, link_id="", parent_id="T3"),
    "source_lines": _assign_ids(
        "line_id",
        [
            {"feed": feed, "raw_line": line}
            for feed, lines in FEEDS.items()
            for line in lines
        ],
    ),
    "search_phrases": _assign_ids(
        "phrase_id", [{"phrase": phrase} for phrase in PHRASES]
    ),
    "impression_items": [
        {"impression_id": impression_id, "item_id": item_id, "click": click}
        for impression_id, item_id, click in [
            ("", 77, 2),
            ("", 77, 2),
            ("", 78, 0),
            ('a,"b"\n', 77, 1),
            ("gone", 5, None),
        ]
    ],
    "impressions": [
        {
            "impression_id": "",
            "timestamp_impression": "2017-11-05 01:30:00",
            "uvh": "SS1,2S3",
            "adunit_id": "",
        },
        {
            "impression_id": "",
            "timestamp_impression": "2017-11-05 01:30:00+05:30",
            "uvh": "",
        },
        {"impression_id": "never shown", "adunit_id": "AA"},
    ],
    "article_terms": _assign_ids(
        "row_id",
        [
            {
                "keywords": " nested term ,,nested,W1,w1,tide",
                "keywords_score": "1,2,NaN,0.5,-2",
            },
            {
                "keywords": "nested,diet,ti",
                "keywords_score": "null",
                "concepts": "nested",
                "concepts_score": "1,2,3",
            },
            {"keywords": "", "concepts": None, "concepts_score": "Infinity"},
        ],
        item_id=77,
    ),
    "visits": _assign_ids(
        "row_id",
        VISITS,
        dataset="train",
        full_visitor_id="007",
        session_id="s",
        visit_id=1,
    ),
    "papers": [
        dict(
            zip(
                (
                    "pmid",
                    "paper_set",
                    "pub_date",
                    "article_title",
                    "author_str",
                    "ref_list",
                ),
                paper,
            )
        )
        for paper in PAPERS
    ],
    "loan_leads": _assign_ids("lead_id", LEADS, as_text=True),
    "machines": _assign_ids("machine_identifier", MACHINES, as_text=True),
    "labelled_texts": _assign_ids("text_id", TEXTS),
    "lexicon": LEXICON,
}
