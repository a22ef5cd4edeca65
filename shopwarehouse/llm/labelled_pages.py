"""Labelled pages that the main-text model learns from.

The pages are made up for training and cover common layouts.  Text of the main article
begins with "* "; all other text is around it.
"""

_MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/sport'>Sport</a></li><li><a href='/about'>About us</a></li></ul>"
_LONG = "The council met on Tuesday to discuss the new bridge, which will cross the river near the old mill and carry both trains and bicycles once it opens."
_MORE = "Engineers said that the work would take three years. They expect the first trains to run in spring, after tests of the signals and the new track."
_SHORT = "It rained."
_REMARK = "I have lived here for forty years and never needed a bridge. Who is going to pay for all of this in the end? Not me, I hope."

PAGES = [
    f"<html><head><title>Bridge</title></head><body><nav>{_MENU}</nav><div class='ad'>Buy new boots today. Half price until Sunday.</div><article><h1>* A new bridge</h1><p>* {_LONG}</p><p>* {_SHORT}</p><p>* {_MORE}</p></article><footer>&copy; The Daily. All rights reserved.</footer></body></html>",
    f"<body><header><a href='/'>The Daily</a><p>News since 1901.</p></header><nav class='main-menu'>{_MENU}</nav><main><h1>* Trains return</h1><p>* {_MORE}</p><h2>* What comes next</h2><p>* {_SHORT}</p><ul><li>* New rails</li><li>* New signals and a longer platform</li></ul><p>* {_LONG}</p></main><aside><h3>Most read</h3><ul><li><a href='/1'>Mayor resigns</a></li><li><a href='/2'>Market moves</a></li></ul></aside><footer><p>Contact the editors by post or telephone.</p></footer></body>",
    f"<body><div id='header'><h2>City Blog</h2></div><div class='menu'>{_MENU}</div><div id='content' class='post'><h1>* On bridges</h1><p>* {_LONG}</p><blockquote>* {_SHORT}</blockquote><p>* {_MORE}</p></div><div id='comments'><h3>3 comments</h3><div class='comment'><p>{_REMARK}</p></div><div class='comment'><p>{_MORE}</p></div></div><div id='footer'>Powered by a small machine.</div></body>",
    f"<body><div class='cookie-notice'><p>We use cookies to make this site better. By reading on you accept them.</p><button>Accept</button></div><div class='sidebar'><h3>Newsletter</h3><form><label>Your email</label><p>Sign up for our letter, sent every week to all of our readers.</p></form></div><article class='entry'><header><h1>* River news</h1><p>* {_SHORT}</p></header><p>* {_LONG}</p><p>* {_LONG}</p></article><section class='comments'><h2>Comments</h2><p>{_REMARK}</p><p>{_LONG}</p></section></body>",
    f"<body><nav class='breadcrumb'><a href='/'>Home</a> / <a href='/n'>News</a></nav><article><h1>* Mill to reopen</h1><p>* {_MORE}</p><div class='advert'><p>{_LONG}</p></div><p>* {_SHORT}</p><aside class='related'><h4>Related</h4><p>{_MORE}</p></aside><p>* {_LONG}</p><form action='/vote'><p>Do you like the mill? Tell us what you think about it.</p></form><div class='share'><a href='#'>Share</a></div><section id='comments'><p>{_REMARK}</p></section></article><footer><p>{_LONG}</p></footer></body>",
    f"<body><div class='topbar notice'>Our shop is closed on Monday. Orders sent before noon leave on the next day.</div><div class='page'><div class='story-body'><h1>* Floods</h1><p>* {_LONG}</p><table><tr><td>* Monday</td><td>* Four metres</td></tr><tr><td>* Tuesday</td><td>* Five metres</td></tr></table><p>* {_MORE}</p></div><div class='widget'><p>Weather: {_MORE}</p></div><div class='promo banner'><p>{_MORE}</p></div></div><div class='site-footer copyright'><p>{_SHORT}</p></div></body>",
    f"<body><div role='banner'>The Weekly</div><div role='navigation'>{_MENU}</div><div role='main'><h1>* Short notes</h1><p>* {_SHORT}</p><p>* {_SHORT}</p><p>* Yes.</p><p>* {_MORE}</p></div><div role='complementary'><p>{_LONG}</p></div><div role='contentinfo'><p>{_MORE}</p></div></body>",
    f"<body><h1>* A plain page</h1><p>* {_LONG}</p><p>* {_MORE}</p><p>* {_SHORT}</p><p>* {_LONG}</p></body>",
    f"<body><p>* {_MORE}</p><p>* {_SHORT}</p><hr><p>* {_LONG}</p></body>",
    f"<body><header><h1>The Daily</h1></header><div class='ads'><p>{_LONG}</p></div><div class='article-text'><h2>* Harvest</h2><p>* {_LONG}</p><figure><figcaption>* The mill in summer</figcaption></figure><p>* {_SHORT}</p></div><div class='sponsored'><p>{_MORE}</p></div><div class='subscribe newsletter'><p>{_LONG}</p></div><div class='disqus replies'><p>{_REMARK}</p><p>{_SHORT}</p></div></body>",
    f"<body><div class='alert warning'><p>{_MORE}</p></div><div class='popup modal consent gdpr'><p>{_LONG}</p></div><article><h1>* Roads</h1><p>* <a href='/r'>The road</a> was closed. {_LONG}</p><ol><li>* First turn left at the mill.</li><li>* Then right.</li></ol><pre>* left right left</pre></article><div class='tags links'><a href='/t'>roads</a> <a href='/u'>mill</a></div><div class='author bio'><p>{_MORE}</p></div><div class='pagination pager'><a href='/2'>Next</a></div></body>",
    f"<body><aside id='left' class='side'><p>{_LONG}</p></aside><div class='wrapper container'><div class='text body'><h1>* Ships</h1><p>* {_MORE}</p><p>* {_LONG}</p></div><aside><p>{_MORE}</p><p>{_SHORT}</p></aside></div><div class='login search toolbar'><form><p>{_SHORT}</p></form></div><div class='user-comments discussion'><article class='comment'><p>{_REMARK}</p></article><article class='comment'><p>{_SHORT}</p></article></div><div class='legal terms privacy'><p>{_MORE}</p></div></body>",
    f"<body><nav>{_MENU}</nav><div class='ad'>{_SHORT}</div><article><h1>* Rain on the hills and in the valley today</h1><p>* {_SHORT}</p></article><footer>{_SHORT}</footer></body>",
    f"<body><nav>{_MENU}</nav><article><h1>* Rain</h1><p>* {_SHORT} The river rose by a metre, and the mill was closed</p></article><footer>{_MORE}</footer></body>",
    f"<body><header>{_SHORT}</header><main><h1>* Sun</h1><p>* The sun was out again, and so were the boats on the lake.</p></main><footer>{_SHORT}</footer></body>",
    f"<body><div class='nav'>{_MENU}</div><div class='content'><h1>* Snow</h1><p>* {_SHORT}</p></div><div class='footer'>{_SHORT}</div></body>",
]
