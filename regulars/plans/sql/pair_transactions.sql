SELECT * FROM txns SEMI JOIN pair_requests USING (buid, piid)
