"""The CSV reader on files written byte for byte by the test."""

import os

from pulseboard.schemas import ORDER_ROWS, TWEET_ROWS
from pulseboard.sources.csv_files import read_csv


def test_windows_1252_orders_bound_by_header(spark, scratch):
    # Made-up order lines; columns deliberately out of order.
    text = (
        'state,sales,row_id,order_id,order_date,customer_name,category,sub_category,quantity,discount,profit\r\n'
        'Québec,12.5,1,OR-1,3/7/2016,"José “Pepe” Ruiz",Toys,Kites,2,0.1,-1.25\r\n'
        ',,2,OR-2,,"",Toys,"Kites, big",,,\r\n'
        '"North ""A""",7,3,OR-3,1/1/2017,"Ann\nLee",TOYS ,x,1,0,0\r\n'
    )
    path = os.path.join(scratch, "orders.csv")
    with open(path, "wb") as f:
        f.write(text.encode("cp1252"))
    rows = {r["row_id"]: r.asDict() for r in read_csv(spark, path, ORDER_ROWS, encoding="windows-1252").collect()}
    assert list(read_csv(spark, path, ORDER_ROWS, encoding="windows-1252").columns) == ORDER_ROWS.fieldNames()
    assert rows[1] == {"row_id": 1, "order_id": "OR-1", "order_date": "3/7/2016", "customer_name": "José “Pepe” Ruiz",
                       "category": "Toys", "sub_category": "Kites", "sales": 12.5, "quantity": 2, "discount": 0.1,
                       "profit": -1.25, "state": "Québec"}
    assert rows[2]["customer_name"] == "" and rows[2]["state"] is None and rows[2]["order_date"] is None
    assert rows[2]["sales"] is None and rows[2]["sub_category"] == "Kites, big"
    assert rows[3]["state"] == 'North "A"' and rows[3]["customer_name"] == "Ann\nLee" and rows[3]["category"] == "TOYS "


def test_utf8_tweets_keep_text_and_ids(spark, scratch):
    # Made-up tweets for the test.
    text = (
        "tweet_id,author_id,inbound,created_at,text,response_tweet_id,in_response_to_tweet_id\n"
        '9223372036854775807,100001,true,Fri Sep 15 04:09:27 +0000 2017,"  hi, there 😀\n\tbye  ",,\n'
        '2,AcmeCare,false,,"say ""hi""","1,3",9223372036854775807\n'
        '3,100002,,,,,\n'
    )
    path = os.path.join(scratch, "tweets.csv")
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))
    rows = {r["tweet_id"]: r for r in read_csv(spark, path, TWEET_ROWS).collect()}
    assert rows[9223372036854775807]["text"] == "  hi, there 😀\n\tbye  "
    assert rows[9223372036854775807]["inbound"] is True and rows[9223372036854775807]["response_tweet_id"] is None
    assert rows[2]["text"] == 'say "hi"' and rows[2]["response_tweet_id"] == "1,3"
    assert rows[2]["in_response_to_tweet_id"] == 9223372036854775807
    assert rows[3]["inbound"] is None and rows[3]["text"] is None
