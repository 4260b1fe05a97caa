"""Handwritten HTML test pages, each paired with its expected article text blocks. All content is fictional."""

HEADLINE = "Town votes to rebuild the old stone bridge"
A = (
    "After two winters of detours, the town has voted to rebuild the bridge that the flood carried away, in the same "
    "grey stone."
)
B = (
    "Engineers expect the work to take fourteen months. A footbridge will open first, so that children can walk to "
    "school again."
)
C = (
    "Not everyone is pleased. Shopkeepers on the east bank say that another year without traffic will close several "
    "of them."
)
PARAGRAPH_D = (
    "The council will publish the plans next week, and residents have until the end of March to object to any part "
    "of them."
)
AD_TEXT = (
    "Save forty percent on garden furniture, this weekend only, at all our stores."
)
READER_COMMENT = "My grandfather helped to repair that bridge, and I am glad that it will look the way he remembered it."
READ_MORE_TEXT = "Read the full plans for the new bridge here."
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{name}</a></li>' for name in ("News", "Sport", "Arts", "Jobs")
    )
    + "</ul>"
)
TOP = f"<nav>{MENU}</nav>"
BOTTOM = "<footer><p>&copy; 2025 The Valley Post</p></footer>"
H1 = f"<h1>{HEADLINE}</h1>"


def render_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def make_case_with_insert(markup, *expected_blocks):
    """Return the HTML and expected text blocks for a standard article with `markup` inserted in the middle."""
    return (
        f"{TOP}<article>{H1}{render_paragraphs(A, B)}{markup}{render_paragraphs(C, PARAGRAPH_D)}</article>{BOTTOM}",
        [HEADLINE, A, B, *expected_blocks, C, PARAGRAPH_D],
    )


def make_article_case(markup):
    return markup, [HEADLINE, A, B, C, PARAGRAPH_D]


def format_paragraphs(template):
    return "".join(map(template.format, (A, B, C, PARAGRAPH_D)))


BODY = render_paragraphs(A, B, C, PARAGRAPH_D)

# Misleading or uninformative class names and IDs, and article content that resembles boilerplate.
MISLEADING_PAGES = {
    "state class": make_article_case(
        f'{TOP}{H1}<div class="entry-content has-comments">{BODY}</div>{BOTTOM}'
    ),
    "section anchor": make_case_with_insert(
        f'<section id="binary-search"><h2>Binary search</h2>{render_paragraphs(B, A)}</section>',
        "Binary search",
        B,
        A,
    ),
    "heading anchor": make_case_with_insert(
        '<h2 id="legal-status">Legal status</h2>', "Legal status"
    ),
    "named link": make_case_with_insert(
        '<p>The mayor said <a class="related" href="/x">the new dam</a> would help.</p>',
        "The mayor said the new dam would help.",
    ),
    "code comment": make_case_with_insert(
        '<pre>span = 14 <span class="hljs-comment"># in metres</span></pre>',
        "span = 14 # in metres",
    ),
    "linked paragraph": make_case_with_insert(
        f'<p><a href="/plans">{READ_MORE_TEXT}</a></p>', READ_MORE_TEXT
    ),
    "foreign advert": make_case_with_insert(f'<div class="werbung">{AD_TEXT}</div>'),
}

# Layouts modeled on common site builders.
VARIED_PAGES = {
    "tagged post": make_article_case(
        f'{TOP}<article class="post type-post tag-social category-legal">{H1}{BODY}</article>{BOTTOM}'
    ),
    "utility classes": make_article_case(
        f'<div class="flex px-4">{MENU}</div><div class="mx-auto max-w-2xl">{H1}<div class="mt-6">{BODY}</div></div>'
        f'<div class="py-8 text-sm">{MENU}</div>'
    ),
    "hashed classes": make_article_case(
        f'{TOP}<main class="css-1x9">{H1}{format_paragraphs("<div class=css-8kq><p class=css-at9>{}</p></div>")}</main>{BOTTOM}'
    ),
    "paragraphs as divs": make_article_case(
        f'{TOP}<div id="story">{H1}{format_paragraphs("<div class=para>{}</div>")}</div>{BOTTOM}'
    ),
    "column beside a sidebar": make_article_case(
        f'{TOP}<div class="container with-sidebar"><div class="col-8">{H1}{BODY}</div>'
        f'<div class="col-4 sidebar">{render_paragraphs(AD_TEXT)}{MENU}</div></div>{BOTTOM}'
    ),
    "more comments than story": make_article_case(
        f'{TOP}<article>{H1}{BODY}</article><div id="comments">'
        + f'<div class="comment"><b>Sam</b><div class="comment-body">{render_paragraphs(READER_COMMENT)}</div></div>'
        * 12
        + f"</div>{BOTTOM}"
    ),
    "consent dialog": make_article_case(
        f'<div role="dialog" class="cmp">{render_paragraphs(AD_TEXT)}<button>Accept</button></div>{TOP}<main>{H1}{BODY}</main>{BOTTOM}'
    ),
    "teasers after": make_article_case(
        f"{TOP}<main><article>{H1}{BODY}</article><section><h2>More from us</h2>{MENU}</section></main>{BOTTOM}"
    ),
    "manual": make_case_with_insert(
        f'<section id="sharing-links"><h2>Sharing links</h2>{render_paragraphs(PARAGRAPH_D)}<pre>share --all</pre></section>',
        f"Sharing links {PARAGRAPH_D} share --all",
    ),
    "callout": make_case_with_insert(
        f'<div class="admonition note">{render_paragraphs(C)}</div>', C
    ),
    "quotation": make_case_with_insert(
        f'<blockquote class="pull">{render_paragraphs(READER_COMMENT)}</blockquote>',
        READER_COMMENT,
    ),
    "list": make_case_with_insert(
        "<ul><li>Two lanes</li><li>One footpath</li></ul>", "Two lanes", "One footpath"
    ),
    "table": make_case_with_insert(
        '<div class="table-wrap"><table><tr><th>Year<th>Cost<tr><td>2026<td>4 million</table></div>',
        "Year Cost 2026 4 million",
    ),
    "french advert": make_case_with_insert(f'<div class="publicite">{AD_TEXT}</div>'),
    "advert with a link": make_case_with_insert(
        f'<div id="slot-2"><a href="/go">{AD_TEXT}</a></div>'
    ),
    "sign-up box": make_case_with_insert(
        f'<div class="newsletter-box"><h3>Stay informed</h3>{render_paragraphs(AD_TEXT)}</div>'
    ),
    "share bar": make_case_with_insert(
        '<div class="share"><a href="/a">Mail</a> <a href="/b">Print</a></div>'
    ),
    "inline advert": make_case_with_insert(f'<span class="advert">{AD_TEXT}</span>'),
    "sponsored paragraph": make_case_with_insert(f'<p class="sponsored">{AD_TEXT}</p>'),
    "aside": make_case_with_insert(f"<aside><h4>Read also</h4>{MENU}</aside>"),
}
