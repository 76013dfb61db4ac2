"""Constants that define what a log line is and which traffic a report counts.

All substring tests in the reports are literal and case-sensitive: ``bot``
drops ``botany`` but keeps ``Bot``; ``js`` also drops ``json``.  The token
lists are plain tuples so callers can pass their own.
"""

# Access-log line grammar (common or combined format), anchored at the start
# only, so trailing fields are ignored.  \d \w \s \S are ASCII classes.
# Groups: 1 address, 2 timestamp, 3 request, 4 status, 5 bytes, 6 referer,
# 7 user agent.
LINE_PATTERN = (
    r'^(?:((?:\d{1,3}\.){3}\d{1,3}) )?\S+ \S+ \[(\d{2}/\w{3}/\d{4}(?::\d{2}){3})\s\S\d{4}\] '
    r'"(.*?)" (\S+) (\S+)(?: "(.*?)" "(.*?)")?'
)

# LINE_PATTERN with the time-zone offset after the timestamp also captured.
# It matches exactly the same lines.  Groups: 1 address, 2 timestamp,
# 3 offset, 4 request, 5 status, 6 bytes, 7 referer, 8 user agent.
RECORD_PATTERN = (
    r'^(?:((?:\d{1,3}\.){3}\d{1,3}) )?\S+ \S+ \[(\d{2}/\w{3}/\d{4}(?::\d{2}){3})\s(\S\d{4})\] '
    r'"(.*?)" (\S+) (\S+)(?: "(.*?)" "(.*?)")?'
)

# RECORD_PATTERN for logs whose clients may also be host names or IPv6 addresses:
# any text without white space stands as the client.
NAMED_CLIENT_PATTERN = (
    r'^(?:(\S+) )?\S+ \S+ \[(\d{2}/\w{3}/\d{4}(?::\d{2}){3})\s(\S\d{4})\] '
    r'"(.*?)" (\S+) (\S+)(?: "(.*?)" "(.*?)")?'
)

# Names of the RECORD_PATTERN groups, in group order.
RECORD_FIELDS = (
    "remote_ip", "date_time", "zone", "request", "status", "bytes", "referer", "user_agent",
)

# Ontology request path: the first place in the request where a word character
# is followed by /ontologies/, a non-empty word, a slash and a possibly empty
# word.  Groups: 1 ontology id, 2 request type.
PATH_PATTERN = r"\w/ontologies/(\w+)/(\w*)"

# Date format of the first 11 characters of the logged timestamp.
LOG_DATE_FORMAT = "dd/MMM/yyyy"

# Raw-line tokens of the plain bot filter.
BOT_TOKENS = ("bot", "crawler")

# Raw-line tokens of the strict bot filter used by the usage reports.
STRICT_BOT_TOKENS = ("bot", "crawler", "root", "graph")

# Request tokens that mark static assets.
ASSET_TOKENS = ("js", "img", "css")

# Request token of graph-view requests, dropped by the ontology reports.
GRAPH_TOKEN = "/graph"

# Request token of API traffic; everything else is user-interface traffic.
API_TOKEN = "/api"

# Request token of a search.
SEARCH_TOKEN = "/search?"

# Status text of a successful request.
OK_STATUS = "200"
