"""Made-up pages with labelled text blocks, from which the extractor's decision tree is grown.

A block whose text begins with ``+`` belongs to the article; the sign is no part of the text.
"""

SAMPLE_PAGES = [
    """<html><head><title>Harbour news</title></head><body><header><a href="/">Harbour Daily</a><p>All the news by the sea</p>
<form><p>Search the archive of twenty years</p></form></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Sport</a>
<li><a href="/c">Weather reports</a></ul></nav><article><h1>+ Old lighthouse opens again</h1><p>+ After six years of repairs the
lighthouse at the north pier opened its doors on Sunday, and several hundred people climbed its stairs.</p><p>+ It rained.</p>
<p>+ The keeper said that the <a href="/l">new lamp</a> can be seen from forty kilometres away on a clear night.</p>
<h2>+ What comes next</h2><p>+ A small museum will follow in spring.</p></article><aside><h3>Most read</h3><p>
<a href="/x">Ferry times change</a></p><p>Subscribe to our letter and get the best stories every week in your mail.</p></aside>
<section class="comments"><h3>Comments</h3><p>I was there as a child and I remember the long way up, lovely to read this.</p>
<p>Nice!</p></section><footer><p>Copyright Harbour Daily, all rights reserved, reprint only with permission.</p></footer></body>""",
    """<body><div class="cookie-notice">We use cookies to make this site better and to show you adverts that fit you.</div>
<div id="menu"><a href="1">Start</a> <a href="2">Recipes</a> <a href="3">Contact</a></div><div id="text"><h1>+ Bread in a pot</h1>
<p>+ Mix flour, water, salt and a little yeast in the evening and leave the dough alone until the next morning.</p><ul><li>+ 500 g
flour</li><li>+ 350 g water</li><li>+ salt</li></ul><p>+ Bake it in a hot pot with the lid on, for forty minutes, then ten
minutes without the lid.</p><p>+ Enjoy.</p></div><div class="ad">Pots and pans at half the price, only this week.</div>
<div class="related"><a href="4">Rolls for Sunday</a><a href="5">Rye bread with seeds</a></div><p><a href="6">Imprint</a>
<a href="7">Privacy</a></p></body>""",
    """<body><p><a href="/">Forum</a> | <a href="/new">New posts</a> | <a href="/in">Log in</a></p><p>+ The river has three bridges. The
oldest was built of wood and burned down twice before the town paid for stone, which took a generation.</p><p>+ The second is
for trains only and the third, the widest, carries the road to the coast.</p><p>+ All three are lit at night.</p><p>
<a href="/p">Previous page</a> <a href="/n">Next page</a></p><div class="footer">Made with care by people who like rivers and the
towns beside them.</div></body>""",
    """<body><main><div class="share"><a href="s">Share</a></div><header><h1>+ Why owls fly silently</h1></header><p>+ Owls hunt by ear.
</p><p>+ Soft fringes on their feathers break up the air, so that the wings make hardly any sound that prey could hear.</p><div
class="advert"><p>Binoculars for every budget, order today and pay nothing for the delivery.</p></div><p>+ Engineers copy the
trick for fans.</p><form><p>Tell us what you think of this page and leave your address below.</p></form><footer><p>Filed under
birds</p></footer></main><div class="sidebar"><p>Our club meets every month in the old school, guests are always welcome.</p><ul>
<li><a href="o">Owls</a></li><li><a href="e">Eagles of the north</a></li></ul></div></body>""",
    """<body><table><tr><td><a href="/">Gardens</a></td></tr><tr><td>Plants and tools since 1990</td></tr><tr><td><a href="/t">Trees</a>
</td></tr><tr><td><a href="/f">Flowers and herbs</a></td></tr></table><h1>+ Moving an old apple tree</h1><p>+ Wait until the leaves have
fallen, then dig a trench around the roots, as wide as the crown, and wrap them in cloth before you lift the tree.</p><p>+ Water it well.
</p><p>+ In the first summer the tree will bear no fruit, and that is as it should be, for it must grow new roots.</p><table><tr><td>
<a href="/o">Older entries</a></td></tr><tr><td>Open every day from nine</td></tr><tr><td><a href="/w">Write to us</a></td></tr></table>
</body>""",
    """<body><div><a href="/">Town library</a></div><div>Welcome, reader</div><div><a href="/c">Catalogue</a> <a href="/h">Opening hours</a></div>
<div>+ The reading room on the second floor is closed until March, because its roof has to be made new after the storm.</div><div>+ Books
can still be ordered at the desk, and they will be brought down within the hour.</div><div>+ We are sorry for the noise.</div><div>
<a href="/m">Map of the house</a></div><div>Library of the town</div><div><a href="/i">Imprint</a></div></body>""",
    """<body><article><h1>+ Ferry late</h1><p>+ The morning ferry left an hour late because of fog over the whole bay.</p><p>+ Nobody
minded.</p></article><div><a href="/n">Next story</a></div></body>""",
    """<body><main><p>+ Tonight</p><p><a href="/t">+ Tickets for all shows</a></p><p>+ The choir sings old songs from the islands, and entry is free
for children.</p><p>+ Doors open early.</p><p><a href="/m">+ All concerts of the year</a></p></main></body>""",
    """<body><div>This site stores small files on your device so that it works as it should.</div><div><a href="/">Herald</a></div>
<article><h1>+ Bridge report out</h1><p>+ The committee says that the old bridge can stay open for ten more years.</p><p><a href="/r">+ Read
the full report of the committee</a></p><ul><li><a href="/1">+ Part one: the piers</a></li><li><a href="/2">+ Part two: the road</a></li></ul>
<p>+ Work begins in May.</p></article><div>All texts and pictures belong to the Herald and its writers, ask before you copy.</div></body>""",
    """<body><article><p><a href="/s">+ The study</a></p><p>+ Bees find their way home by the sun, and on cloudy days by the shape of the
land below them.</p><p><a href="/d">+ Data of all flights</a></p></article><p>You have read two of five free stories this month.</p>
<p>Printed on paper from old forests, delivered by bicycle in the whole town.</p></body>""",
    "+ A text file without any markup is one long block of words, and all of it is what its writer wanted to say.",
    "+ Notes from the meeting of the garden club",
    "<p>+ The well dried up in August.</p><p>+ It took the village three weeks to dig a deeper one, and everybody helped.</p>",
    "<body><p>+ Snow fell on the pass all night, so the bus to the upper valley waits for the plough.</p></body>",
]
