"""Small edge-case tables. All content, including the corrupted text and files, is synthetic."""

import json
import math
import random
import zlib
from datetime import datetime, timedelta, timezone
from itertools import product

from millrace.defaults import TERMS
from tests import plain_png

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=timezone.utc)


def build():
    dice = random.Random(5)
    builders = (
        article_lines,
        word_list,
        postings,
        posting_lines,
        survey_lines,
        feed_pages,
        image_files,
        pixels,
        bodies,
        terrains,
        edges,
        field_edits,
        documents,
        embeddings,
        events,
    )
    tables = {builder.__name__: builder(dice) for builder in builders}
    for rows in tables.values():
        dice.shuffle(rows)
    return tables


def make_article_line(title, text):
    return f'"<page><title>{title}</title><text>{text}</text></page>",'


def with_line_numbers(values):
    return [(7 * index - 20, value) for index, value in enumerate(values)]


def argb(red, green, blue, alpha=255):
    return int.from_bytes(bytes([alpha, red, green, blue]), "big", signed=True)


def article_lines(dice):
    tokens = [
        *TERMS[:9],
        "java",
        "JAVA",
        "Java,",
        "(",
        ")",
        "(tea)",
        "eat",
        "Eat",
        "é",
        "",
    ]
    texts = [" ".join(dice.choices(tokens, k=dice.randrange(12))) for _ in range(40)]
    return with_line_numbers(
        [
            make_article_line("Balanced", "(a (b) c) ()"),
            make_article_line("", ""),
            make_article_line("", "Scala"),
            make_article_line("  ", ")("),
            make_article_line("Linux rulez", "Java\tPHP Ruby\u00a0CSS Perl\nScala"),
            make_article_line("Java", "only in the title"),
            make_article_line("tea  Tea", "Java Java</title><text>Java C++  C#"),
            make_article_line("Été 😀", "😀 e\u0301 \x00 Groovy"),
            make_article_line(
                "a" * 40 + "the quick brown fox jumps over the lazy dog", "((("
            ),
            make_article_line("Revised", "Haskell Clojure"),
            make_article_line("Revised", "nothing now"),
            "😀" * 14 + "wide</title><text>Java" + "😀" * 16,
            "x" * 13 + "</title><text>" + "x" * 16,
            "x" * 14 + "</title><text>" + "x" * 15,
            "</title><text>" + make_article_line("first marker too early", "Java"),
            "",
            "no marker, Java",
            *[make_article_line("ate", "Java eat")] * 20,
            *(
                make_article_line(dice.choice(["eat tea", "nil", "a", text[:9]]), text)
                for text in texts
            ),
        ]
    )


def word_list(dice):
    words = "Rex Lin Zulu nil null Uzi rulez Linux ate eat eat Eat tea a aa aaa at e t été 😀 it's"
    return with_line_numbers([*words.split(), "", "tea ", "Java", "a" * 41, "a" * 42])


def postings(dice):
    rows = [
        (1, 1, 5007, None, 3, "Java"),
        *((5000 + i, 2, None, 1, dice.randint(-5, 400), None) for i in range(2100)),
        *[(2, 1, 20, None, 0, "PHP")] * 30,
        *[(20, 2, None, 2, -4, "Java")] * 30,
        *[(3, 1, 5001, None, 0, None)] * 20,
        (30, 2, 30, 3, INT_MAX, None),
        (4, 1, 999, 1, -INT_MAX - 1, "java"),
        (5, 2, None, None, 1, None),
        (6, 2, None, 20, 1, None),
        (7, 3, 5, 1, 1, "Java"),
        (8, 2, None, 7, 1, None),
        (9, 2, None, 9, 1, None),
        (10, 1, 10, None, 1, " Java"),
        (LONG_MAX, 1, -LONG_MAX - 1, None, 1, "Groovy"),
        (-LONG_MAX - 1, 2, None, LONG_MAX, 90_000, ""),
        *((900 + i, 2, None, 404, 2, None) for i in range(30)),
    ]
    for question_id in range(100, 220):
        tag = dice.choice([*TERMS[:6], "Ünknown", "😀", "\uffee", None])
        accepted_id = dice.choice([None, question_id * 100])
        rows.append((question_id, 1, accepted_id, None, dice.randint(-1, 2), tag))
        for answer_id in range(
            question_id * 100, question_id * 100 + dice.randrange(4)
        ):
            rows.append(
                (
                    answer_id,
                    2,
                    None,
                    question_id,
                    int(dice.paretovariate(0.7)) - 3,
                    None,
                )
            )
    return rows


def posting_lines(dice):
    lines = [
        "1,1,5007,,3,Java",
        "1,1,,,3,PHP",
        "1,2,20,,0,php",
        "2,20,,2,-4",
        "2,20,,2,77,,extra",
        "1,+007,-0,+5,-1,C#,more,fields",
        f"1,{LONG_MAX},,,{INT_MAX},C++ ",
        f"1,{LONG_MAX + 1},,,0,",
        f"1,11,{LONG_MAX + 1},,0,",
        f"1,12,,,{INT_MAX + 1},",
        f"2,{'0' * 30}13,,1,1",
        "2,300,,1,5",
        "1,300,,,0",
        "1,300,,,0,Java",
        "2,301,,300,5",
        *[
            "",
            "1,2,3,4",
            "1, 2,,,0",
            '"1",2,,,0',
            "1,2,,,0.5",
            "1,2,,,",
            "1,٢,,,0",
            "1,2,-,,0",
        ],
        *["1,14,,,0\n", "type,id,accepted,parent,score,tag"],
        *["2,21,,1,9,"] * 20,
    ]
    for question_id in range(400, 800):
        lines.append(f"1,{question_id},,,0,{dice.choice([*TERMS[:12], 'Cobol', ''])}")
        for answer_id in range(
            question_id * 100, question_id * 100 + dice.randrange(4)
        ):
            lines.append(
                f"2,{answer_id},,{question_id},{int(dice.paretovariate(0.8)) - 3}"
            )
    return with_line_numbers(lines)


def survey_lines(dice):
    header = "t01id,teage,t010101,line_no,t180101,telfs,t050101,a.b `c`,t1802,T0101,t17,tesex,t0201"
    lines = [
        header,
        "007,14,3,1,0,1,-3,0,9,5,5,1,0",
        "008,22.9,+3,1,-0,2.9,0.0,0,0.1,5,5,1.9,2.9",
        ",55.5,00,1,1,4,2.99,0,-2,5,5,-1,0",
        "009,15,1,1,1,4.5,1,1,1,1,1,1,1",
        f"010,{'9' * 25},1,1,1,-1,1,1,1,1,1,2,1",
        header,
        "",
        *(
            f"bad,30,{cell},1,1,1,1,1,1,1,1,1,1"
            for cell in ("", "NA", " 1", "1e3", "1,1", "NaN")
        ),
        "short,30,1",
    ]
    for i in range(60):
        age = dice.choice([23, 55, 56, 80])
        status = dice.randint(1, 5)
        sex = 2
        a, b, c, d = (dice.choice([0, 0, 0.1, 0.7, 45, 600]) for _ in range(4))
        lines.append(f"{i:04d},{age},{a},0,{b},{status},{c},0,{d},9,9,{sex},0")
    return with_line_numbers(lines + lines[-2:])


def feed_pages(dice):
    counts = [
        5,
        12.75,
        -0.9,
        "12",
        "-3.5",
        "+4",
        "100+",
        " 7",
        "",
        True,
        None,
        [1],
        {"n": 1},
    ]
    counts += [
        INT_MAX,
        INT_MAX + 0.5,
        INT_MAX + 1,
        -INT_MAX - 1,
        str(INT_MAX + 1),
        1e30,
    ]
    edge_cases = [
        None,
        3,
        [{"text": "nested iPad", "retweets": 1}],
        json.dumps({"text": "quoted iPad", "retweets": 1}),
        {"text": 5, "retweets": 1},
        {"text": None, "retweets": 1},
        {"Text": "wrong case", "retweets": 1},
        {"text": "", "retweets": 1},
        {"text": "no count"},
        {"text": "fallback ios", "retweets": None, "retweet_count": 8},
        {"text": "no fallback ios", "retweets": "many", "retweet_count": 8},
        {
            "text": ' "q" \\ \n\r\t\u2028 😀 Nexus ',
            "retweets": 2,
            "origin": {"text": "web"},
        },
        *({"text": "😀" * n, "retweet_count": 1} for n in (125, 126, 140, 141)),
        *({"text": f"iPhone {i}", "retweets": count} for i, count in enumerate(counts)),
    ]
    post = '{"text": "raw iPad", "retweets": 1e2}'
    payloads = [
        None,
        "",
        "[]",
        " [] ",
        "null",
        post,
        f"[{post}",
        f"[{post}] x",
        f"[{post}]]",
    ]
    payloads += [
        f"[{post}],[{post}]",
        f"\n[{post}]\n",
        "[{'text': 'a', 'retweets': 1}]",
    ]
    duplicate_key_post = (
        '{"text": "id twice, iOS", "retweet_count": "4", "id": 1, "id": 2}'
    )
    payloads += [
        f'[7, {duplicate_key_post}, null, {{"text": 1, "retweets": 1}}, {post}]',
        f"[{duplicate_key_post}] x",
    ]
    pages = [("odd", body) for body in [json.dumps(edge_cases), *payloads]]
    texts = [
        "radios",
        "radios ",
        "IPAD",
        "Galaxy",
        "android é",
        "plain",
        "same iOS",
        "same iOS",
    ]
    for _ in range(25):
        posts = [
            {"text": dice.choice(texts), "retweets": dice.randint(0, 3)}
            for _ in range(5)
        ]
        pages.append((dice.choice(["a", "B", "é", "😀", "\uffee"]), json.dumps(posts)))
    return [
        (page_id, feed, BASE_TIMESTAMP, body)
        for page_id, (feed, body) in with_line_numbers(pages)
    ]


def image_files(dice):
    def generate_pixels(width, height, channels):
        return [
            [tuple(dice.randbytes(channels)) for _ in range(width)]
            for _ in range(height)
        ]

    valid_png = plain_png.encode(generate_pixels(11, 9, 4))
    black_pixel_data = zlib.compress(bytes(4))
    return with_line_numbers(
        [
            valid_png,
            valid_png,
            plain_png.encode(generate_pixels(1, 1, 3), [4]),
            plain_png.encode(generate_pixels(1, 12, 4), [3, 4, 2]),
            plain_png.encode(generate_pixels(13, 7, 3), [4, 4, 3, 1, 0, 2]),
            plain_png.encode([[(9, 200, 31, 0)] * 9] * 8),
            valid_png + b"trailing",
            valid_png[:-1],
            valid_png[:-12],
            valid_png[:60],
            valid_png[:90] + bytes([valid_png[90] ^ 1]) + valid_png[91:],
            plain_png.assemble_png((1, 1, 8, 2, 0, 0, 1), black_pixel_data),
            plain_png.assemble_png((3, 1, 8, 0, 0, 0, 0), black_pixel_data),
            plain_png.assemble_png((1, 2, 8, 2, 0, 0, 0), black_pixel_data),
            plain_png.assemble_png(
                (2**32 - 1, 2**32 - 1, 8, 2, 0, 0, 0), black_pixel_data
            ),
            plain_png.assemble_png((1, 1, 8, 2, 0, 0, 0), black_pixel_data[:-4]),
            plain_png.assemble_png(
                (1, 1, 8, 2, 0, 0, 0), zlib.compress(bytes([5, 0, 0, 0]))
            ),
            b"GIF89a and so on, for more than twenty-four bytes",
            b"",
            None,
        ]
    )


def pixels(dice):
    def random_colour():
        return argb(*dice.randbytes(4))

    tile_boundary_coords = product(range(246, 262), range(-9, 3))
    # One pixel in each of 125 density cells, so every cell's quota of candidate centroids is zero.
    sparse_colours = enumerate(product(range(16, 256, 50), repeat=3))
    rows = [
        *(
            (1, x, y, random_colour())
            for x, y in tile_boundary_coords
            if dice.random() < 0.8 and y != -4
        ),
        *((2, x, y, argb(64, 128, 0, 7)) for x, y in product(range(6), repeat=2)),
        *((3, 0, y, random_colour()) for y in range(10)),
        *[(-4, 5, 5, 0)] * 30,
        *((5, i % 11, i // 11, argb(*rgb)) for i, rgb in sparse_colours),
        *((6, INT_MAX - i, -INT_MAX - 1 + i, random_colour()) for i in range(3)),
        (7, 0, 0, random_colour()),
        (7, 299, 700, random_colour()),
    ]
    return rows + rows[:15]


def bodies(dice):
    rows = [(1, 2.0, 1.0, 1.0, 0.0, 0.0)]
    rows += [(2, 0.0, float(i), float(i % 3), 900.0, 0.0) for i in range(5)]
    rows += [(3, 1.5, 4.0, 4.0, 50.0, 50.0)] * 20
    rows += [(4, 100.0, 0.0, 0.0, 0.0, 0.0)] * 2
    rows += [(4, 0.0, 80.0, 60.0, s, s) for s in (-900.0, 28.0, 29.0, 900.0)]
    for invalid_value, index in product(
        (None, math.nan, math.inf, -math.inf), range(5)
    ):
        rows.append(
            (
                dice.choice([4, 5]),
                *(invalid_value if i == index else 1e6 for i in range(5)),
            )
        )
    rows.append((4, -1.0, 1e6, 1e6, 0.0, 0.0))
    for _ in range(120):
        index = dice.gauss(0, 30) * dice.choice([1, 1, 9]), dice.gauss(-70, 5)
        rows.append((6, dice.random(), *index, dice.gauss(0, 40), dice.gauss(0, 40)))
    return [(body_id, *row) for body_id, row in with_line_numbers(rows)]


def terrains(dice):
    layouts = [
        None,
        "",
        "\n",
        "S",
        "T",
        "sT",
        "ST",
        "S-T",
        "So\noT",
        "To\noS",
        "S\n\nT",
        "SSTT",
    ]
    layouts += ["oS😀\no\no T\r\n", "\n\n-S\n--oT", "S\nooo\n--o\nToo", "T-S\nooo\nT"]
    for _ in range(25):
        cells = [dice.choices("ooo-", k=dice.randint(6, 8)) for _ in range(7)]
        for marker in "ST":
            cells[dice.randrange(7)][dice.randrange(6)] = marker
        layouts.append("\n".join(map("".join, cells)))
    return with_line_numbers(layouts)


def edges(dice):
    moves = ["Left", "Right", "Up", "Down"]
    rows = [(-5, dice.randrange(60), dice.choice(moves[1:3]), True) for _ in range(15)]
    rows += [(-5, -5, "Left", True), (-5, None, "Up", True), (-5, 70, "left", True)]
    rows += [(-5, 71, None, True), (-5, 72, "Up", None), (-5, 73, "Up", False)]
    rows += [(80, 81, "Up", True)]
    rows += [(-5, 74, "Down", True), (-5, 74, "Up", True), (74, None, None, None)]
    for _ in range(170):
        endpoints = dice.randrange(50), dice.randrange(-5, 60)
        rows.append((*endpoints, dice.choice(moves), dice.random() < 0.9))
    return rows + rows[-1:] * 20


def field_edits(dice):
    values = [
        None,
        "",
        "1",
        "1",
        " 2 ",
        "\t2",
        "68.",
        ".5",
        ".",
        "-",
        "+1e3",
        "1e",
        "NaN",
        "1d",
    ]
    values += ["x", "😀" * 126, "y" * 141]
    rows = []
    for session_id, num_events in [
        (1, 150),
        *((other_id, dice.randint(1, 9)) for other_id in range(2, 30)),
    ]:
        for seq in range(-3, 3 * num_events - 3, 3):
            received_at = BASE_TIMESTAMP + timedelta(
                seconds=seq // 9 + dice.choice([0, 0, 0, 4, 30])
            )
            value = dice.choice(values[:4] if session_id == 1 else values)
            field = dice.choice(["message", "a", "b", "c", "A"])
            rows.append((session_id, seq, field, value, received_at))
    rows += [
        (99, 1, "a", "1", BASE_TIMESTAMP),
        (99, 2, "b", "-3.", BASE_TIMESTAMP),
        (99, 3, "c", ".5", BASE_TIMESTAMP),
    ]
    return rows + rows[::7] + rows[:1] * 20


def documents(dice):
    rows = [("abb", None), (None, None), ("", "none"), (None, "none"), ("zzz", "lone")]
    rows += [
        ("abcdefgh", "even"),
        ("abccddeeee", "ties"),
        ("😀\uffee\x00 \n", "EN"),
        ("q", ""),
    ]
    rows += [("".join(dice.choices("aaaabbc dé", k=40)), "en") for _ in range(30)]
    return [(doc_id, *row) for doc_id, row in with_line_numbers(rows + rows[-2:])]


def embeddings(dice):
    vectors = [[float(dice.randint(-2, 2)) for _ in range(64)] for _ in range(90)]
    vectors += vectors[:1] * 20
    vectors += [None, [], [1.0] * 63, [1.0] * 65]
    vectors += [
        [invalid_value] + [1.0] * 63 for invalid_value in (None, math.nan, math.inf)
    ]
    return [
        (vec_id, vector, dice.choice([None, 1, 2]))
        for vec_id, vector in with_line_numbers(vectors)
    ]


def events(dice):
    rows = []
    for i in range(150):
        event_time = dice.choice(
            [None, *(BASE_TIMESTAMP + timedelta(microseconds=i + d) for d in range(9))]
        )
        value = dice.choice([None, math.nan, math.inf] + [dice.uniform(-i, i) * i] * 20)
        rows.append(
            (i // 2, event_time, dice.choice([None, 1, 1, 1, 2, 2, i]), "view", value)
        )
    return rows + rows[::9] + [(500, BASE_TIMESTAMP, 3, "view", 8.0)] * 20
