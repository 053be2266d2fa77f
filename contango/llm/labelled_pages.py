"""Made-up web pages with their main text marked, from which the page model learns.

One page a line. A plus or minus at the end of a tag says that the text within
is or is not main text, up to the next mark below it; above all marks it is not.
WORD, LINE and TEXT stand for a word, a short line and a paragraph, TEXTS for
several paragraphs, MENU for a list of links and ASIDE for a block that only its class
tells apart from an article.
"""

from __future__ import annotations

import random
import re

PAGES = """
<nav>MENU</nav><div class="ad">LINE</div><article +><h1>LINE</h1>TEXTS</article><footer>LINE</footer>
<nav>MENU</nav><article +><h1>LINE</h1>TEXTS<div class="ad" ->LINE</div>TEXTS</article><footer><p>LINE</p></footer>
<header><a>WORD</a><nav>MENU</nav></header><main><article +><h1>LINE</h1>TEXTS</article></main><aside><h3>LINE</h3>MENU</aside><footer><p>LINE</p>MENU</footer>
<header><h1>LINE</h1><p>LINE</p></header><article +><header><h1>LINE</h1><p>LINE</p></header>TEXTS<footer -><p>LINE</p></footer></article><footer>LINE</footer>
<header class="site-header"><div class="logo">WORD</div>MENU</header><div class="content" +><h1>LINE</h1>TEXTS</div><div class="sidebar"><p>TEXT</p>MENU</div><div class="footer"><p>LINE</p></div>
<div id="header"><h1><a>LINE</a></h1></div><div id="menu">MENU</div><div id="content" +><h2>LINE</h2>TEXTS</div><div id="footer"><p>TEXT</p></div>
<div class="cookie-banner"><p>TEXT</p><button>WORD</button></div><nav>MENU</nav><main +><h1>LINE</h1>TEXTS</main><section id="comments"><h2>LINE</h2><div class="comment"><p>TEXT</p></div><div class="comment"><p>TEXT</p></div></section><footer>LINE</footer>
<div class="wrapper"><div class="top"><span>WORD</span></div><div class="post" +><h1>LINE</h1><div class="entry-content">TEXTS</div><div class="share-buttons" -><a>WORD</a> <a>WORD</a></div></div><div class="comments-area"><h3>LINE</h3><ol class="comment-list"><li>TEXT</li><li><p>TEXT</p></li></ol><form><p>LINE</p><button>WORD</button></form></div></div>
<div class="page"><nav class="breadcrumbs"><a>WORD</a> <a>WORD</a></nav><article class="story" +><h1>LINE</h1><p>LINE</p>TEXTS<aside class="related" -><h4>LINE</h4>MENU</aside>TEXTS</article></div><div class="newsletter"><p>TEXT</p><form><label>WORD</label><button>WORD</button></form></div><footer><p>TEXT</p></footer>
<div>MENU</div><div +><h1>LINE</h1>TEXTS</div><div>LINE</div>
<div><div>MENU</div><div +>TEXTS</div></div>
<div><a>WORD</a> <a>WORD</a> <a>WORD</a></div><div +><h2>LINE</h2>TEXTS<ul><li>LINE</li><li>TEXT</li></ul></div>
<table><tr><td>MENU</td><td +><h1>LINE</h1>TEXTS</td></tr></table>
<body +>TEXTS</body>
<body +><h1>LINE</h1>TEXTS</body>
<body +>TEXT</body>
<body +><p>LINE</p></body>
<body +>LINE</body>
<body +>TEXT<p>TEXT</p></body>
<body +><h1>LINE</h1>TEXT<br>TEXT</body>
<div +>TEXTS</div>
<div +><p>TEXT</p></div>
<div +><p>LINE</p></div>
<div +>TEXT</div>
<div><div +>TEXTS</div></div>
<div><div +><p>LINE</p><p>TEXT</p></div><div class="footer">LINE</div></div>
<section +><h2>LINE</h2>TEXTS</section>
<article +><p>LINE</p></article>
<article +>TEXT</article>
<nav>MENU</nav><article +><p>LINE</p></article><footer>TEXT</footer>
<nav>MENU</nav><div class="ad">TEXT</div><article +><h1>LINE</h1><p>LINE</p></article><footer>LINE</footer>
<nav>MENU</nav><article +><h1>WORD</h1><p>WORD</p></article><div class="comments"><p>TEXT</p><p>TEXT</p></div><footer>TEXTS</footer>
<header>TEXT</header>ASIDE<main +><h1>WORD</h1><p>LINE</p></main>ASIDE<footer>TEXT</footer>
<aside>TEXTS</aside><article +><h2>LINE</h2><p>LINE</p></article><form>TEXTS</form><section class="comments"><article><p>TEXT</p></article></section>
<nav>MENU</nav><footer>TEXT</footer>
<nav>MENU</nav><main></main><footer><p>LINE</p></footer>
<body +><nav ->MENU</nav>TEXTS<footer ->LINE</footer></body>
<body +><nav ->MENU</nav><h1>LINE</h1>TEXTS</body>
<body +><header -><p>LINE</p></header><h1>LINE</h1>TEXTS<div class="comments" -><p>TEXT</p></div><footer -><p>TEXT</p></footer></body>
<form><div id="top-menu">MENU</div><div class="main-content" +><h1>LINE</h1>TEXTS<table><tr><th>WORD</th><td>LINE</td></tr><tr><th>WORD</th><td>LINE</td></tr></table></div><div class="copyright">LINE</div></form>
<header><nav>MENU</nav></header><main><div role="alert"><p>TEXT</p></div><article +><h1>LINE</h1><h2>LINE</h2>TEXTS<h2>LINE</h2>TEXTS<blockquote><p>TEXT</p></blockquote><pre>TEXT</pre></article><section class="related-articles"><h2>LINE</h2><article><h3><a>LINE</a></h3><p>LINE</p></article><article><h3><a>LINE</a></h3><p>LINE</p></article></section></main><footer>MENU<p>LINE</p></footer>
<div class="notice">TEXT</div><div class="navbar">MENU</div><div class="article-body" +>TEXTS<div class="advertisement" ->TEXT</div>TEXTS<figure><figcaption>LINE</figcaption></figure></div><div class="sponsored"><p>TEXT</p></div>
<div id="gdpr-consent"><p>TEXT</p></div><div class="container"><div class="row"><div class="col-8" +><h1>LINE</h1>TEXTS</div><div class="col-4 widget"><h4>LINE</h4><p>TEXT</p></div></div></div><div class="site-footer"><p>TEXT</p></div>
<div class="popup modal"><h2>LINE</h2><p>TEXT</p></div><section class="hero banner"><p>LINE</p></section><section class="text" +><h1>LINE</h1>TEXTS</section><section class="subscribe"><p>TEXT</p></section><section class="reviews comments"><article class="comment"><p>TEXT</p></article></section>
<article +><h1>LINE</h1>TEXTS<section class="comments" -><h2>LINE</h2><article><p>TEXT</p></article><article><p>TEXT</p></article></section></article>
<article +><h1>LINE</h1>TEXTS<form -><p>LINE</p><label>WORD</label><button>WORD</button></form>TEXTS<nav ->MENU</nav></article>
<article +><div class="social" ->MENU</div><h1>LINE</h1>TEXTS<div class="author-bio"><p>LINE</p></div><div class="cookie-notice" -><p>TEXT</p></div></article>
<header>LINE</header><aside><p>TEXT</p></aside><article +><h1>LINE</h1>TEXTS<aside -><p>TEXT</p></aside></article><aside class="ad">LINE</aside>
<header><h1>LINE</h1>MENU</header><div class="alert">LINE</div><main +><section><h2>LINE</h2>TEXTS</section><section><h2>LINE</h2>TEXTS<ol><li>TEXT</li><li>LINE</li></ol></section></main><div id="disqus_thread"><p>TEXT</p><p>TEXT</p></div>
<div class="menu">MENU</div><div class="promo">TEXT</div><div id="main" +><h1>LINE</h1><div>TEXT</div><div>TEXT</div><div>LINE</div><dl><dt>WORD</dt><dd>TEXT</dd></dl></div><div id="sidebar"><div class="widget"><p>TEXT</p></div><div class="widget">MENU</div></div><div id="bottom">LINE</div>
<nav>MENU</nav><section class="search"><form><label>WORD</label></form></section><article +>TEXTS</article><div class="responses"><div><p>TEXT</p></div><div class="reply"><p>TEXT</p></div></div><footer><address>LINE</address></footer>
<div class="sidebar left"><p>TEXT</p></div><div class="article" +><h1>LINE</h1>TEXTS<p class="ad" ->LINE</p>TEXTS<ul class="tags" -><li><a>WORD</a></li></ul></div><div class="footer-legal">TEXT</div>
<body +>ASIDE<h1>LINE</h1>TEXTSASIDEASIDE</body>
<body +>ASIDEASIDETEXTSASIDE</body>
<main +><h1>LINE</h1>TEXTSASIDETEXTSASIDE</main>ASIDE
ASIDEASIDE<article +><h1>LINE</h1>TEXTSASIDETEXTS</article>ASIDE
ASIDE<div class="content" +><h1>LINE</h1>TEXTSASIDETEXTSASIDE</div>ASIDE
ASIDE<div +><h1>LINE</h1>TEXTS</div>ASIDEASIDE
"""

ASIDES = ("ad advert sponsored promo-box menu navbar breadcrumb comments comment-list replies cookie-notice alert popup notice "
          "sidebar widget related recommended footer copyright newsletter login search share social").split()

_WORDS = "a the river stone of under light house and walks over green in morning letters quiet with train window paper".split()


def _say(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(_WORDS, k=words)).capitalize()


def labelled_pages(copies: int = 5, seed: int = 0) -> list[str]:
    """All pages, each several times with texts of different lengths; some paragraphs have a few words only."""
    rng = random.Random(seed)
    fill = {
        "WORD": lambda: _say(rng, 1),
        "LINE": lambda: _say(rng, rng.randint(2, 9)) + rng.choice(["", "", "."]),
        "TEXT": lambda: ". ".join(_say(rng, rng.randint(3, 14)) for _ in range(rng.choice([1, 1, 2, 4, 8]))) + ".",
        "TEXTS": lambda: "".join(f"<p>{fill['TEXT']()}</p>" for _ in range(rng.choice([1, 2, 4, 9, 40]))),
        "MENU": lambda: "<ul>" + "".join(f"<li><a>{_say(rng, 1)}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>",
    }
    fill["ASIDE"] = lambda: "<div class='{}' ->{}</div>".format(rng.choice(ASIDES), rng.choice([
        fill["TEXT"](), fill["LINE"](), f"<p>{fill['TEXT']()}</p>", f"<h3>{fill['LINE']()}</h3>{fill['TEXTS']()}"]))
    return [re.sub("TEXTS|TEXT|LINE|WORD|MENU|ASIDE", lambda m: fill[m[0]](), page)
            for page in PAGES.strip().splitlines() for _ in range(copies)]
