"""Synthetic HTML pages in each site's layout, including the defects found in real pages."""

UPPER_HEADER = [
    "メーカー",
    "車種",
    "年式",
    "シフト",
    "走行",
    "型式",
    "評価",
    "価格(万円)",
]
LOWER_HEADER = ["更新年月", "グレード", "排気量", "車検", "色", "装備"]

_TITLES = [
    "アオバ ミナモ G",
    "AOBA&nbsp;ミナモ &amp; <b>ナビ</b><!-- old -->付",
    " ",
    "1 < 2 &lt;x&gt;",
    "<i></i>",
]
_PRICES = [
    "<span>68</span><span>.5</span>万円",
    "189 万円",
    "1,280万円",
    "１２３．５万円",
    "応談",
    "9&nbsp;9万円",
    "",
]
_MILEAGES = [
    "<span>3.5</span>万km",
    "8000km",
    "5,000km",
    "1,2.5万km",
    "１.１万km",
    "3万 km",
    "約3万km",
    "不明",
    "",
]
_NOISE = [
    "",
    '<!-- <div class="cassette"><article class="card"> -->',
    '<script>if (a < b) write(\'<div class="cassette"><article class="card"></td>\')</script>',
    "<style>p > b { color: red }</style></span>",
    '<div class="card"><section class="cassette"></section></div><br/><img alt="a > b">',
]


def render_portal_card(
    title,
    total_price,
    specs,
    areas=("東山県", "本町"),
    inner="",
    opening='<div class="cassette">',
):
    boxes = "".join(
        f'<div class="specList__detailBox"><dt class="specList__title">{label}</dt>'
        + ("" if text is None else f'<dd class="specList__data">{text}</dd>')
        + "</div>"
        for label, text in specs
    )
    return (
        f'{opening}<h3 class="cassetteMain__title"><a href="/1">{title}</a></h3>'
        f'<p class="totalPrice__content">{total_price}</p><p class="basePrice__content">90万円</p>'
        f'<div class="cassetteMain__specInfo"><dl class="specList">{boxes}</dl></div><dl class="specList">{boxes}</dl>'
        f'{inner}<div class="cassetteSub__area">{"".join(f"<p>{area}</p>" for area in areas)}</div></div>'
    )


def render_market_card(title, blocks, inner="", classes="card exhibited-car"):
    def render_block(items):
        item_template = '<li class="meta-item"><span class="label">{}</span>{}</li>'
        items_html = "".join(
            item_template.format(label, content) for label, content in items
        )
        return (
            f'<div class="meta-items"><ul>{items_html}</ul><ul>{items_html}</ul></div>'
        )

    return (
        f'<article class="{classes}"><header><h2 class="card-title">{title}</h2></header><div class="card-body">'
        f'<div class="loan">{render_block([("支払総額", "1万円")])}</div>{"".join(map(render_block, blocks))}</div>{inner}</article>'
    )


def render_html_table(rows):
    return (
        "<table>"
        + "".join(
            f"<TR>{''.join(f'<td>{cell}</td>' for cell in row)}</TR>" for row in rows
        )
        + "</table>"
    )


def make_lot_rows(mileage="3.0", price="95 ～ 108"):
    upper_row = [
        "アオバ",
        '<a href="#">ミナモ</a>&nbsp;',
        "R2",
        "AT",
        mileage,
        "AB1",
        "4.5",
        price,
    ]
    return [
        upper_row,
        ["2025/10", "ハイブリッド\N{IDEOGRAPHIC SPACE} G<br>Z", "1500", "", "白", "AC"],
    ]


def render_auction_table(lot_rows):
    return render_html_table([UPPER_HEADER, LOWER_HEADER, *[["注記"]] * 6, *lot_rows])


def _sample_entries(draw, entries):
    return draw.choices(entries, k=draw.randrange(len(entries) + 3))


def _generate_portal_card(draw, depth=0):
    specs = [
        *(
            ("年 <i></i>式", year)
            for year in ("<span>2020</span>(R02)", "２０１９年", "R02")
        ),
        *(("走行距離", draw.choice(_MILEAGES)) for _ in range(3)),
        *(
            ("車検", text)
            for text in (
                "<span>2026(R08)年</span><span>1月</span>",
                "2027年\n１１月",
                "2026年123月",
                "車検整備付",
            )
        ),
        *[
            ("修復歴", "なし"),
            ("保証", ""),
            ("整備", None),
            ("排気量", "1500cc"),
            ("ミッション", "CVT"),
            ("駆動", "4WD"),
            ("", "x"),
        ],
    ]
    return render_portal_card(
        draw.choice(_TITLES),
        draw.choice(_PRICES),
        _sample_entries(draw, specs),
        areas=_sample_entries(draw, ["東山県", "", "本町"]),
        inner=(
            _generate_portal_card(draw, depth + 1)
            if depth < 2 and draw.random() < 0.15
            else ""
        ),
        opening=draw.choice(
            [
                '<div class="cassette">',
                "<DIV CLASS=cassette>",
                "<div id='a>' class='x\tjs_listTableCassette'>",
            ]
        ),
    )


def _generate_market_card(draw, depth=0):
    def generate_amount_html():
        price = draw.choice(_PRICES)
        return draw.choice(
            [
                f"<strong>{price}</strong><small>万円</small>",
                f"<strong>{price}</strong>",
                price,
            ]
        )

    spec_texts = [
        *[
            ("年式", "2020年"),
            ("年式", "令和元年"),
            ("板金歴", "なし"),
            ("出品地域", "東山"),
            ("予定納期", ""),
            ("色", "白"),
        ],
        *(("走行距離", draw.choice(_MILEAGES)) for _ in range(3)),
        *(
            ("車検", text)
            for text in ("26年1月", "２７年011月", "2027年3月", "26年123月", "26年 1月")
        ),
    ]
    amounts = [
        (label, generate_amount_html())
        for label in _sample_entries(
            draw, ["支払総額", "支払総額", "本体価格", "諸費用", " "]
        )
    ]
    specs = _sample_entries(
        draw,
        [(label, f'<span class="text-sm">{text}</span>') for label, text in spec_texts]
        + [("板金歴", "")],
    )
    return render_market_card(
        draw.choice(_TITLES),
        draw.choice(
            [[amounts, specs]] * 6 + [[specs], [amounts], [], [amounts, specs, specs]]
        ),
        inner=(
            _generate_market_card(draw, depth + 1)
            if depth < 2 and draw.random() < 0.15
            else ""
        ),
        classes=draw.choice(["card", "exhibited-car", "exhibited-car-overview x"]),
    )


def _generate_auction_tables(draw):
    lot_rows = []
    for _ in range(draw.choice([0, 3, 8, 8, 104])):
        price = draw.choice(
            ["95 ～ 108", "15～12", "10", "", "1,280", "１２", "1.5-2.5-3"]
        )
        lot_rows += make_lot_rows(
            draw.choice(["3.0", "0.57", "１.２", "12"]), price
        ) + draw.choice([[], [], [["&nbsp;", ""]]])
    if lot_rows and draw.random() < 0.4:
        malformed_rows = draw.choice(
            [
                make_lot_rows("不明"),
                make_lot_rows()[:1],
                [make_lot_rows()[0][:7], ["x"] * 5],
                [UPPER_HEADER],
            ]
        )
        position = draw.randrange(len(lot_rows) + 1)
        lot_rows[position:position] = malformed_rows
    table = render_auction_table(lot_rows)
    reversed_table = render_html_table(
        [row[::-1] for row in [UPPER_HEADER, LOWER_HEADER, *lot_rows]]
    )
    variants = [table] * 5 + [
        render_html_table([["menu", table]]),
        reversed_table,
        table + reversed_table,
        render_html_table([UPPER_HEADER[:6]]),
    ]
    variants += [
        render_html_table([UPPER_HEADER]),
        render_html_table([["".join(UPPER_HEADER)], *lot_rows]),
    ]
    variants.append(f"<table>{UPPER_HEADER}</table>")
    return render_html_table([UPPER_HEADER[:3]]) + draw.choice(variants)


def generate_edge_case_page(draw, site):
    """Generate `content_type` and `page_bytes` for a page of the given site, occasionally truncated or corrupted."""
    if site == "auction":
        content = _generate_auction_tables(draw)
    else:
        generate_card = (
            _generate_market_card if site == "market" else _generate_portal_card
        )
        content = "".join(
            draw.choice(_NOISE) + generate_card(draw) for _ in range(draw.randrange(6))
        )
    html = f"<!DOCTYPE html><html><body>{draw.choice(_NOISE)}{content}<footer>①㈱</footer></body></html>"
    if draw.random() < 0.15:
        html = html[: html.index("<", draw.randrange(len(html) - 7))]

    content_type, encoding = draw.choice(
        [("text/html; charset=UTF-8", "utf-8")] * 4
        + [
            ("text/html; charset=Shift_JIS", "cp932"),
            ("text/html;charset=MS932", "cp932"),
            ("text/html", "cp932"),
        ]
        + [
            (None, "utf-8"),
            ("text/html; charset=iso-8859-1", "utf-8"),
            ("text/html; charset=utf-8", "cp932"),
        ]
    )
    body = html.encode(encoding)
    return {
        "content_type": content_type,
        "page_bytes": draw.choice([body] * 20 + [body + b"\x81", b"", None]),
    }
