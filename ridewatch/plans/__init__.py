"""Jobs: each reads the landed tables in a folder and returns a DataFrame.

``history``  - analytics over landed ride updates (payload time)
``topic``    - decoding and auditing topic records and consumer offsets
``snapshots``- ingest of landed feed documents
``stored``   - reading, checking and maintaining the stored ranking table
"""
